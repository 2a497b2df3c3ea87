-- shared_motion_accounts
WITH readings AS (
  SELECT DISTINCT lower(trim("user", ' ')) AS account, "timestamp" AS t, x, y, z
  FROM accelerometer_landing
  WHERE lower(trim("user", ' ')) <> '' AND "timestamp" IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
),
following AS (
  SELECT account, row_number() OVER (PARTITION BY account ORDER BY t, x, y, z) AS place,
         list([x, y, z]) OVER (PARTITION BY account ORDER BY t, x, y, z ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS motions
  FROM readings
),
stretch AS (SELECT * FROM following WHERE len(motions) = 10 AND len(list_distinct(motions)) > 1),
met AS (
  SELECT DISTINCT a.account, b.account AS other, a.place + i AS place
  FROM stretch a JOIN stretch b ON a.motions = b.motions AND a.account <> b.account CROSS JOIN range(10) AS r(i)
),
counted AS (SELECT account, other, count(*) AS n FROM met GROUP BY ALL)
SELECT a.account AS user_a, a.other AS user_b, a.n AS readings_a, b.n AS readings_b
FROM counted a JOIN counted b ON a.account = b.other AND a.other = b.account
WHERE a.account < a.other
