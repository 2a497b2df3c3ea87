-- consent_status_changes
WITH old AS (
  SELECT customername, email, phone, birthday, lower(trim(serialnumber, ' ')) AS serialnumber, registrationdate,
         lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(trim(serialnumber, ' ')) ORDER BY lastupdatedate DESC NULLS LAST, customername ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, birthday ASC NULLS LAST, serialnumber ASC NULLS LAST, registrationdate ASC NULLS LAST, lastupdatedate ASC NULLS LAST, sharewithresearchasofdate ASC NULLS LAST, sharewithpublicasofdate ASC NULLS LAST) AS rn
        FROM customer_landing) WHERE rn = 1 AND serialnumber IS NOT NULL
), new AS (
  SELECT customername, email, phone, birthday, lower(trim(serialnumber, ' ')) AS serialnumber, registrationdate,
         lastupdatedate, sharewithresearchasofdate, sharewithpublicasofdate
  FROM (SELECT *, row_number() OVER (PARTITION BY lower(trim(serialnumber, ' ')) ORDER BY lastupdatedate DESC NULLS LAST, customername ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, birthday ASC NULLS LAST, serialnumber ASC NULLS LAST, registrationdate ASC NULLS LAST, lastupdatedate ASC NULLS LAST, sharewithresearchasofdate ASC NULLS LAST, sharewithpublicasofdate ASC NULLS LAST) AS rn
        FROM (SELECT * FROM customer_landing UNION ALL SELECT * FROM customer_landing_delta) AS all_deliveries) WHERE rn = 1 AND serialnumber IS NOT NULL
)
SELECT n.serialnumber, coalesce(o.sharewithresearchasofdate > 0, false) AS consent_before,
       coalesce(n.sharewithresearchasofdate > 0, false) AS consent_after
FROM new n LEFT JOIN old o ON n.serialnumber = o.serialnumber
WHERE coalesce(o.sharewithresearchasofdate > 0, false) <> coalesce(n.sharewithresearchasofdate > 0, false)
