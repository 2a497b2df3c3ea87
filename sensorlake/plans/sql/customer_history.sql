-- customer_history
WITH deliveries AS (
  SELECT * FROM customer_landing
  UNION ALL BY NAME SELECT * FROM customer_landing_delta
  UNION ALL BY NAME SELECT * FROM customer_landing_delta_2
),
versions AS (
  SELECT * REPLACE (lower(trim(serialnumber, ' ')) AS serialnumber)
  FROM deliveries WHERE serialnumber IS NOT NULL AND lastupdatedate IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY lower(trim(deliveries.serialnumber, ' ')), lastupdatedate
    ORDER BY lastupdatedate DESC NULLS LAST, customername ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, birthday ASC NULLS LAST, deliveries.serialnumber ASC NULLS LAST, registrationdate ASC NULLS LAST, lastupdatedate ASC NULLS LAST, sharewithresearchasofdate ASC NULLS LAST, sharewithpublicasofdate ASC NULLS LAST) = 1
),
starts AS (
  SELECT *, lag(lastupdatedate) OVER w IS NOT NULL
    AND customername IS NOT DISTINCT FROM lag(customername) OVER w AND email IS NOT DISTINCT FROM lag(email) OVER w AND phone IS NOT DISTINCT FROM lag(phone) OVER w AND birthday IS NOT DISTINCT FROM lag(birthday) OVER w AND registrationdate IS NOT DISTINCT FROM lag(registrationdate) OVER w AND sharewithresearchasofdate IS NOT DISTINCT FROM lag(sharewithresearchasofdate) OVER w AND sharewithpublicasofdate IS NOT DISTINCT FROM lag(sharewithpublicasofdate) OVER w AS continues
  FROM versions WINDOW w AS (PARTITION BY serialnumber ORDER BY lastupdatedate)
)
SELECT serialnumber, lastupdatedate AS valid_from,
       lead(lastupdatedate) OVER (PARTITION BY serialnumber ORDER BY lastupdatedate) AS valid_to,
       customername, email, phone, birthday, registrationdate, sharewithresearchasofdate, sharewithpublicasofdate
FROM starts WHERE NOT continues
