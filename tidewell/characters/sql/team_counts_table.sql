-- Records per whole value of the ninth field.
WITH records AS (
    SELECT line_id, file_name, line_text, [
        nullif(if(starts_with(field, '"'),
                  replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
    FROM character_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT f[9] AS teams, count(*) AS count FROM records GROUP BY ALL
