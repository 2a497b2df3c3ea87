-- motion_window_features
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
phone AS (
  SELECT "user" AS email, CAST(floor("timestamp" / 10000) AS BIGINT) * 10000 AS window_start, count(*) AS phone_readings,
         avg(x) AS x_mean, avg(y) AS y_mean, avg(z) AS z_mean,
         stddev_pop(x) AS x_std, stddev_pop(y) AS y_std, stddev_pop(z) AS z_std
  FROM (SELECT DISTINCT * FROM accelerometer_trusted WHERE "timestamp" IS NOT NULL)
  GROUP BY ALL
),
device AS (
  SELECT serialnumber, CAST(floor(sensorreadingtime / 10000) AS BIGINT) * 10000 AS window_start, count(*) AS device_readings,
         avg(distancefromobject) AS distance_mean
  FROM (SELECT DISTINCT * FROM step_trainer_trusted WHERE sensorreadingtime IS NOT NULL)
  GROUP BY ALL
)
SELECT p.email, d.serialnumber, window_start, phone_readings, device_readings, x_mean, y_mean, z_mean, x_std, y_std, z_std,
       distance_mean, CASE WHEN substr(md5(p.email), 1, 2) < '33' THEN 'test' ELSE 'train' END AS split
FROM customer_curated c
JOIN phone p ON p.email = c.email
JOIN device d USING (window_start)
WHERE d.serialnumber = lower(trim(c.serialnumber, ' '))
