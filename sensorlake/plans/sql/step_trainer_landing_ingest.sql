-- step_trainer_landing_ingest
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
SELECT file_path, line_no,
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1]), ' ') AS BIGINT) END AS "sensorreadingtime",
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1]) END AS "serialnumber",
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1]) AS DOUBLE) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1]), ' '), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1]), ' ') AS DOUBLE) END AS "distancefromobject"
FROM good WHERE entity = 'step_trainer'
