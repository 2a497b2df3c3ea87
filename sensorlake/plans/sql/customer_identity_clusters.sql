-- customer_identity_clusters
WITH RECURSIVE tagged AS (
  SELECT CASE WHEN lower(trim(email, ' ')) <> '' THEN 'email:' || lower(trim(email, ' ')) END AS e,
         CASE WHEN lower(trim(serialnumber, ' ')) <> '' THEN 'serial:' || lower(trim(serialnumber, ' ')) END AS s
  FROM customer_landing
), nodes AS (
  SELECT e AS node FROM tagged WHERE e IS NOT NULL
  UNION SELECT s FROM tagged WHERE s IS NOT NULL
), edges AS (
  SELECT e AS a, s AS b FROM tagged WHERE e IS NOT NULL AND s IS NOT NULL
  UNION SELECT s, e FROM tagged WHERE e IS NOT NULL AND s IS NOT NULL
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
)
SELECT split_part(node, ':', 1) AS kind, substr(node, strpos(node, ':') + 1) AS value, min(other) AS cluster
FROM reach GROUP BY node
