-- customer_landing_ingest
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
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'customername')[1]) END AS "customername",
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'email')[1]) END AS "email",
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'phone')[1]) END AS "phone",
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'birthday')[1]), ' ') AS DATE) END AS "birthday",
       CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1])) = 'VARCHAR' THEN json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'serialnumber')[1]) END AS "serialnumber",
       coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'registrationdate')[1]), ' ') AS TIMESTAMPTZ)) END) AS "registrationdate",
       coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'lastupdatedate')[1]), ' ') AS TIMESTAMPTZ)) END) AS "lastupdatedate",
       coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithresearchasofdate')[1]), ' ') AS TIMESTAMPTZ)) END) AS "sharewithresearchasofdate",
       coalesce(CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]) AS BIGINT) WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' '), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' ') AS BIGINT) END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(date_diff('day', DATE '1970-01-01', TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' ') AS DATE)) AS BIGINT) * 86400000 END, CASE WHEN json_type(json_extract(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1])) = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z') THEN epoch_ms(TRY_CAST(trim(json_extract_string(text, '/' || list_filter(json_keys(text), lambda k: lower(trim(k, ' ')) = 'sharewithpublicasofdate')[1]), ' ') AS TIMESTAMPTZ)) END) AS "sharewithpublicasofdate"
FROM good WHERE entity = 'customer'
