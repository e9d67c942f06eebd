-- Events and distinct addresses by day, type and location, with subtotals.
WITH logged AS (
    SELECT * REPLACE (lower(event_id) AS event_id)
    FROM event_docs
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(event_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
detailed AS (
    SELECT event_time::DATE AS event_date, event_type,
           if(json_type(doc, '$.ip') = 'VARCHAR', doc ->> '$.ip', NULL) AS ip,
           if(json_type(doc, '$.location') = 'VARCHAR', doc ->> '$.location', NULL) AS location
    FROM (SELECT *, if(json_valid(details), details, NULL) AS doc FROM logged)
)
SELECT (3 - bit_count(grouping(event_date, event_type, location)))::INT AS detail_level,
       event_date, event_type, location, count(*) AS event_count, count(DISTINCT ip) AS addresses
FROM detailed
GROUP BY ROLLUP (event_date, event_type, location)
HAVING count(*) > 0
