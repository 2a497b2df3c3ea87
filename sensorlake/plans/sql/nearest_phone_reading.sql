-- nearest_phone_reading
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
)
SELECT sensorreadingtime, serialnumber, distancefromobject, email, "timestamp", "timestamp" - sensorreadingtime AS gap_ms,
       x AS accel_x, y AS accel_y, z AS accel_z
FROM (
  SELECT s.*, c.email, a."timestamp", a.x, a.y, a.z,
         row_number() OVER (PARTITION BY s.copy, c.email ORDER BY abs(a."timestamp" - s.sensorreadingtime), a."timestamp",
                            a.x NULLS LAST, a.y NULLS LAST, a.z NULLS LAST) AS place
  FROM (SELECT *, row_number() OVER () AS copy FROM step_trainer_trusted WHERE sensorreadingtime IS NOT NULL) s
  JOIN customer_curated c ON lower(trim(c.serialnumber, ' ')) = s.serialnumber
  JOIN accelerometer_trusted a ON a."user" = c.email AND a."timestamp" IS NOT NULL
) WHERE place = 1
