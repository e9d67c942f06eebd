-- What a delivery does to each character.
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
),
compared AS (
    SELECT old, new, (old.page_id IS DISTINCT FROM new.page_id)::INT
         + (old.character_name IS DISTINCT FROM new.character_name)::INT
         + (old.universe IS DISTINCT FROM new.universe)::INT
         + (old.url IS DISTINCT FROM new.url)::INT
         + (old.identity_kind IS DISTINCT FROM new.identity_kind)::INT
         + (old.gender IS DISTINCT FROM new.gender)::INT
         + (old.marital IS DISTINCT FROM new.marital)::INT
         + (old.teams IS DISTINCT FROM new.teams)::INT
         + (old.weight IS DISTINCT FROM new.weight)::INT
         + (old.creators IS DISTINCT FROM new.creators)::INT AS differences
    FROM (SELECT DISTINCT * FROM character_rows) old FULL JOIN delivered new ON old.id = new.id
)
SELECT coalesce(new.id, old.id) AS id,
       CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.id IS NULL THEN 'kept'
            WHEN differences > 0 THEN 'updated' ELSE 'unchanged' END AS merge_action,
       if(merge_action = 'updated', differences, 0) AS changed_fields,
       if(new.id IS NULL, old.character_name, new.character_name) AS character_name,
       if(new.id IS NULL, old.teams, new.teams) AS teams,
       if(new.id IS NULL, old.weight, new.weight) AS weight
FROM compared
