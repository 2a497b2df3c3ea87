-- customer_change_log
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
SELECT n.serialnumber, CASE WHEN o.serialnumber IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       o.lastupdatedate AS old_update, n.lastupdatedate AS new_update
FROM new n LEFT JOIN old o ON n.serialnumber = o.serialnumber
WHERE o.serialnumber IS NULL
   OR n.customername IS DISTINCT FROM o.customername OR n.email IS DISTINCT FROM o.email
   OR n.phone IS DISTINCT FROM o.phone OR n.birthday IS DISTINCT FROM o.birthday
   OR n.registrationdate IS DISTINCT FROM o.registrationdate OR n.lastupdatedate IS DISTINCT FROM o.lastupdatedate
   OR n.sharewithresearchasofdate IS DISTINCT FROM o.sharewithresearchasofdate
   OR n.sharewithpublicasofdate IS DISTINCT FROM o.sharewithpublicasofdate
