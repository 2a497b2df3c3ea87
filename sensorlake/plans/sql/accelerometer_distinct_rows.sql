-- accelerometer_distinct_rows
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
curated_readings AS (
  SELECT * FROM accelerometer_trusted
  WHERE "user" IN (SELECT email FROM customer_curated WHERE email IS NOT NULL)
),
machine_learning_curated AS (
  SELECT CAST(s.sensorreadingtime AS VARCHAR) AS sensorreadingtime, s.serialnumber, s.distancefromobject,
         a."user" AS join_email, CAST(a."timestamp" AS VARCHAR) AS "timestamp",
         a.x AS accel_x, a.y AS accel_y, a.z AS accel_z
  FROM step_trainer_trusted s JOIN curated_readings a ON s.sensorreadingtime = a."timestamp"
)
SELECT DISTINCT "user", "timestamp", x, y, z FROM accelerometer_landing
