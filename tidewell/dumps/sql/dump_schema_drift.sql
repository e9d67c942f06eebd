-- How often each top-level field has each JSON type.
WITH parsed AS (
    SELECT line_id, collection_name,
           CASE WHEN json_valid(line_text)
                THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END
               AS doc
    FROM dump_lines
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY collection_name) AS total
    FROM parsed
    WHERE doc IS NOT NULL
),
members AS (
    SELECT collection_name, total, m.key AS field_name, CASE m.type
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN if(list_contains(json_keys(m.value), '$date'), 'date', 'object')
        ELSE 'number' END AS json_type
    FROM objects, json_each(doc) m
    QUALIFY row_number() OVER (PARTITION BY line_id, m.key ORDER BY m.id DESC) = 1
)
SELECT collection_name, field_name, json_type, count(*) AS line_count, count(*) / total AS share
FROM members
GROUP BY collection_name, field_name, json_type, total
