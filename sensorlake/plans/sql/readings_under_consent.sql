-- readings_under_consent
WITH deliveries AS (
  SELECT * FROM customer_landing
  UNION ALL BY NAME SELECT * FROM customer_landing_delta
  UNION ALL BY NAME SELECT * FROM customer_landing_delta_2
),
records AS (
  SELECT * FROM (SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM deliveries)
  WHERE email IS NOT NULL AND lastupdatedate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email, lastupdatedate ORDER BY lastupdatedate DESC NULLS LAST, customername ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, birthday ASC NULLS LAST, serialnumber ASC NULLS LAST, registrationdate ASC NULLS LAST, lastupdatedate ASC NULLS LAST, sharewithresearchasofdate ASC NULLS LAST, sharewithpublicasofdate ASC NULLS LAST) = 1
),
readings AS (
  SELECT lower(trim("user", ' ')) AS "user", "timestamp", x, y, z FROM accelerometer_landing
)
SELECT r."user", r."timestamp", r.x, r.y, r.z
FROM readings r ASOF JOIN records c ON r."user" = c.email AND r."timestamp" >= c.lastupdatedate
WHERE c.sharewithresearchasofdate > 0 AND c.sharewithresearchasofdate <= r."timestamp"
