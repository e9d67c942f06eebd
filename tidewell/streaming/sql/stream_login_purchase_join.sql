-- Each purchase with each login from its address in the hour before.
WITH addressed AS (
    SELECT DISTINCT lower(event_id) AS event_id, event_time, event_type,
           if(json_type(doc, '$.ip') = 'VARCHAR', doc ->> '$.ip', NULL) AS ip
    FROM (SELECT *, if(json_valid(details), details, NULL) AS doc FROM event_docs)
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND ip IS NOT NULL
)
SELECT ip, p.event_id AS purchase_id, p.event_time AS purchase_time,
       l.event_id AS login_id, l.event_time AS login_time
FROM addressed p JOIN addressed l USING (ip)
WHERE p.event_type = 'purchase' AND l.event_type = 'login'
  AND l.event_time BETWEEN p.event_time - INTERVAL 60 MINUTES AND p.event_time
