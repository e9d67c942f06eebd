-- Each record as a JSON object of its non-null fields.
WITH records AS (
    SELECT line_id, file_name, line_text, [
        nullif(if(starts_with(field, '"'),
                  replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
    FROM character_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT '{' || array_to_string([
    '"' || name || '":' || to_json(f[place])::VARCHAR
    FOR name, place IN ['id', 'PageID', 'Name', 'Universe', 'URL', 'Identity', 'Gender', 'Marital',
                        'Teams', 'Weight', 'Creators']
    IF f[place] IS NOT NULL], ',') || '}' AS value
FROM records
