-- The events of each address, cut at gaps of more than 30 minutes.
WITH addressed AS (
    SELECT DISTINCT lower(event_id) AS event_id, event_time, event_type,
           if(json_type(doc, '$.ip') = 'VARCHAR', doc ->> '$.ip', NULL) AS ip
    FROM (SELECT *, if(json_valid(details), details, NULL) AS doc FROM event_docs)
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND ip IS NOT NULL
),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap
    FROM addressed
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY ip ORDER BY event_time) AS visit_no
    FROM gaps
)
SELECT ip, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY ip, visit_no
