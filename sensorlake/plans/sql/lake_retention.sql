-- lake_retention
WITH newest AS (
  SELECT * FROM zone_versions v WHERE version_id = (SELECT max(version_id) FROM zone_versions o WHERE o.zone = v.zone)
),
needed AS (
  SELECT version_id FROM newest
  UNION SELECT unnest(built_from) FROM newest
  UNION SELECT version_id FROM zone_reads WHERE ended_at IS NULL
),
held AS (
  SELECT DISTINCT unnest(files) AS file FROM zone_versions WHERE version_id IN (SELECT version_id FROM needed WHERE version_id IS NOT NULL)
),
superseded AS (
  SELECT *, lead(committed_at) OVER (PARTITION BY zone ORDER BY version_id) AS superseded_at FROM zone_versions
),
listed AS (
  SELECT version_id, list(DISTINCT file ORDER BY file) AS removable_files
  FROM (SELECT version_id, unnest(files) AS file FROM zone_versions)
  WHERE file NOT IN (SELECT file FROM held WHERE file IS NOT NULL)
  GROUP BY version_id
)
SELECT s.zone, s.version_id, s.superseded_at, coalesce(l.removable_files, []) AS removable_files
FROM superseded s LEFT JOIN listed l USING (version_id)
WHERE s.version_id NOT IN (SELECT version_id FROM needed WHERE version_id IS NOT NULL)
