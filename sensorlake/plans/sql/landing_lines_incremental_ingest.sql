-- landing_lines_incremental_ingest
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
SELECT file_path, line_no, entity, CASE WHEN text = '' THEN 'skipped' WHEN reason IS NOT NULL THEN 'quarantined' ELSE 'loaded' END AS status
FROM classified
