-- landing_key_spellings
WITH lines AS (
  SELECT file_path, line_no, split_part(file_path, '/', 1) AS entity,
         regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS text
  FROM landing_lines
), classified AS (
  SELECT *,
         CASE WHEN text = '' THEN NULL
              WHEN NOT json_valid(text) THEN 'not_json'
              WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
              WHEN len(list_distinct(list_transform(json_keys(text), lambda k: lower(trim(k, ' '))))) < len(json_keys(text))
                THEN 'key_collision'
         END AS reason
  FROM lines
), good AS (
  SELECT * FROM classified WHERE text <> '' AND reason IS NULL
)
SELECT entity, raw_key, lower(trim(raw_key, ' ')) AS canonical, ((entity = 'customer' AND lower(trim(raw_key, ' ')) IN ('customername', 'email', 'phone', 'birthday', 'serialnumber', 'registrationdate', 'lastupdatedate', 'sharewithresearchasofdate', 'sharewithpublicasofdate')) OR (entity = 'accelerometer' AND lower(trim(raw_key, ' ')) IN ('user', 'timestamp', 'x', 'y', 'z')) OR (entity = 'step_trainer' AND lower(trim(raw_key, ' ')) IN ('sensorreadingtime', 'serialnumber', 'distancefromobject'))) AS known, COUNT(*) AS lines
FROM (SELECT entity, unnest(json_keys(text)) AS raw_key FROM good)
GROUP BY entity, raw_key
