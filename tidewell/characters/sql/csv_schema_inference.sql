-- The narrowest type that fits each column of each file.
WITH records AS (
    SELECT line_id, file_name, line_text, [
        nullif(if(starts_with(field, '"'),
                  replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
    FROM character_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
fields AS (
    SELECT file_name, column_name, f[place] AS field,
           try_cast(regexp_extract(field, '^[+-]?\d+$') AS BIGINT) AS number
    FROM records,
         unnest(['id', 'PageID', 'Name', 'Universe', 'URL', 'Identity', 'Gender', 'Marital',
                 'Teams', 'Weight', 'Creators']) WITH ORDINALITY names(column_name, place)
)
SELECT file_name, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN count(try_cast(number AS INT)) = count(field) THEN 'int'
            WHEN count(number) = count(field) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS filled,
       count(*) - count(field) AS missing
FROM fields
GROUP BY file_name, column_name
