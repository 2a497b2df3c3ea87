-- zone_rebuild_plan
WITH RECURSIVE newest AS (
  SELECT zone, max(version_id) AS version_id, arg_max(coalesce(built_from, []), version_id) AS built_from
  FROM zone_versions GROUP BY zone
),
input AS (
  SELECT DISTINCT n.zone, v.zone AS input, v.version_id <> i.version_id AS outdated
  FROM (SELECT zone, unnest(built_from) AS source FROM newest) n
  JOIN zone_versions v ON v.version_id = n.source
  JOIN newest i ON i.zone = v.zone
  WHERE v.zone <> n.zone
),
reach AS (
  SELECT zone, input AS reached FROM input
  UNION
  SELECT r.zone, i.input FROM reach r JOIN input i ON i.zone = r.reached
),
changed AS (SELECT DISTINCT zone FROM input WHERE outdated),
stale AS (SELECT zone FROM changed UNION SELECT zone FROM reach WHERE reached IN (SELECT zone FROM changed))
SELECT zone, version_id,
       coalesce((SELECT list(DISTINCT i.input ORDER BY i.input) FROM input i WHERE i.zone = n.zone AND i.outdated), []) AS outdated_inputs,
       coalesce((SELECT list(DISTINCT r.reached ORDER BY r.reached) FROM reach r
                 WHERE r.zone = n.zone AND r.reached <> n.zone AND r.reached IN (SELECT zone FROM stale)), []) AS rebuild_first
FROM newest n
WHERE zone IN (SELECT zone FROM stale)
