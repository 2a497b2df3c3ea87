-- landing_cast_failures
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
SELECT 'customer' AS entity, 'customername' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1]) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'email' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1]) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'phone' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1]) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'birthday' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1]), ' ') AS DATE) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'serialnumber' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1]) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'registrationdate' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) <> 'NULL') AND (coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' ') AS TIMESTAMPTZ)) END)) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'lastupdatedate' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) <> 'NULL') AND (coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' ') AS TIMESTAMPTZ)) END)) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'sharewithresearchasofdate' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) <> 'NULL') AND (coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' ') AS TIMESTAMPTZ)) END)) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'customer' AS entity, 'sharewithpublicasofdate' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) <> 'NULL') AND (coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' ') AS TIMESTAMPTZ)) END)) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'customer'
UNION ALL
SELECT 'accelerometer' AS entity, 'user' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'user')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'user')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'user')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'user')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'user')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'user')[1]) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'accelerometer'
UNION ALL
SELECT 'accelerometer' AS entity, 'timestamp' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'timestamp')[1]), ' ') AS BIGINT) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'accelerometer'
UNION ALL
SELECT 'accelerometer' AS entity, 'x' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1])) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1]) AS DOUBLE) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1]), ' '), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'x')[1]), ' ') AS DOUBLE) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'accelerometer'
UNION ALL
SELECT 'accelerometer' AS entity, 'y' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1])) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1]) AS DOUBLE) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1]), ' '), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'y')[1]), ' ') AS DOUBLE) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'accelerometer'
UNION ALL
SELECT 'accelerometer' AS entity, 'z' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1])) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1]) AS DOUBLE) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1]), ' '), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'z')[1]), ' ') AS DOUBLE) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'accelerometer'
UNION ALL
SELECT 'step_trainer' AS entity, 'sensorreadingtime' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sensorreadingtime')[1]), ' ') AS BIGINT) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'step_trainer'
UNION ALL
SELECT 'step_trainer' AS entity, 'serialnumber' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1]) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'step_trainer'
UNION ALL
SELECT 'step_trainer' AS entity, 'distancefromobject' AS column_name, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) <> 'NULL') THEN 1 END) AS present, COUNT(CASE WHEN (json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) IS NOT NULL AND json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) <> 'NULL') AND (CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1]) AS DOUBLE) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1]), ' '), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'distancefromobject')[1]), ' ') AS DOUBLE) END) IS NULL THEN 1 END) AS failures FROM good WHERE entity = 'step_trainer'
