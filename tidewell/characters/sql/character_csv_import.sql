-- The last well-formed line of each id, typed.
WITH records AS (
    SELECT line_id, file_name, line_text, [
        nullif(if(starts_with(field, '"'),
                  replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
    FROM character_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
delivered AS (
    SELECT try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS id,
           try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS page_id,
           f[3] AS character_name,
           f[4] AS universe,
           f[5] AS url,
           f[6] AS identity_kind,
           f[7] AS gender,
           f[8] AS marital,
           f[9] AS teams,
           try_cast(regexp_extract(f[10], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
               AS weight,
           f[11] AS creators
    FROM records
    WHERE regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*)){11}')
      AND id IS NOT NULL
      AND (f[2] IS NULL) = (page_id IS NULL)
      AND (f[10] IS NULL) = (weight IS NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
)
FROM delivered
