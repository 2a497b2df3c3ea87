-- sensor_clock_offsets
WITH customer_trusted AS (
  SELECT customername, email, phone, birthday, serialnumber, registrationdate, lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate FROM (
    SELECT *, row_number() OVER (PARTITION BY serialnumber ORDER BY lastupdatedate DESC NULLS LAST, customername ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, birthday ASC NULLS LAST, serialnumber ASC NULLS LAST, registrationdate ASC NULLS LAST, lastupdatedate ASC NULLS LAST, sharewithresearchasofdate ASC NULLS LAST, sharewithpublicasofdate ASC NULLS LAST) AS rn
    FROM customer_landing WHERE sharewithresearchasofdate > 0
  ) WHERE rn = 1
),
accelerometer_trusted AS (
  SELECT lower(trim("user", ' ')) AS "user", "timestamp", x, y, z
  FROM accelerometer_landing
  WHERE lower(trim("user", ' ')) IN (SELECT lower(trim(email, ' ')) FROM customer_trusted WHERE email IS NOT NULL)
),
customer_curated AS (
  SELECT customername, email, phone, birthday, serialnumber, registrationdate, lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST, customername ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, birthday ASC NULLS LAST, serialnumber ASC NULLS LAST, registrationdate ASC NULLS LAST, lastupdatedate ASC NULLS LAST, sharewithresearchasofdate ASC NULLS LAST, sharewithpublicasofdate ASC NULLS LAST) AS rn
    FROM (
      SELECT customername, lower(trim(email, ' ')) AS email, phone, birthday, serialnumber, registrationdate,
             lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate
      FROM customer_trusted WHERE sharewithresearchasofdate > 0
    ) c
    WHERE email IN (SELECT "user" FROM accelerometer_trusted WHERE "user" IS NOT NULL)
  ) WHERE rn = 1
),
step_trainer_trusted AS (
  SELECT sensorreadingtime, lower(trim(serialnumber, ' ')) AS serialnumber, distancefromobject
  FROM step_trainer_landing
  WHERE lower(trim(serialnumber, ' ')) IN
        (SELECT lower(trim(serialnumber, ' ')) FROM customer_curated WHERE serialnumber IS NOT NULL)
),
device AS (
  SELECT DISTINCT c.email, s.serialnumber, s.sensorreadingtime AS t
  FROM customer_curated c JOIN step_trainer_trusted s ON s.serialnumber = lower(trim(c.serialnumber, ' '))
  WHERE s.sensorreadingtime IS NOT NULL AND c.email IS NOT NULL
),
phone AS (SELECT DISTINCT "user" AS email, "timestamp" AS t FROM accelerometer_trusted WHERE "timestamp" IS NOT NULL),
matches AS (
  SELECT d.email, p.t - d.t AS o, count(*) AS n
  FROM device d JOIN phone p ON p.email = d.email AND p.t BETWEEN d.t - 60000 AND d.t + 60000
  GROUP BY ALL
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY n DESC, abs(o), o) AS place,
         coalesce(max(n) FILTER (WHERE o = 0) OVER (PARTITION BY email), 0) AS unshifted
  FROM matches
)
SELECT b.email, d.serialnumber, CASE WHEN 10 * unshifted >= 9 * n THEN 0 ELSE o END AS offset_ms,
       CASE WHEN 10 * unshifted >= 9 * n THEN unshifted ELSE n END AS matched, unshifted AS matched_unshifted, d.device_times
FROM best b JOIN (SELECT email, serialnumber, count(*) AS device_times FROM device GROUP BY ALL) d USING (email)
WHERE place = 1
