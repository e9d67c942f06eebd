-- The newest valid version of each key among those that three runs took.
WITH good AS (
    SELECT * REPLACE (lower(event_id) AS event_id)
    FROM event_docs
    WHERE last_modified IS NOT NULL
      AND event_time IS NOT NULL
      AND json_valid(coalesce(details, 'null'))
      AND regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND length(event_type) <= 50
),
run_1 AS (
    SELECT *, 1 AS run_no FROM good WHERE stored_at < '2025-03-01'
),
run_2 AS (
    FROM run_1 UNION ALL
    SELECT *, 2 FROM good
    WHERE stored_at < '2025-03-20'
      AND last_modified > ALL (SELECT last_modified FROM run_1)
),
taken AS (
    FROM run_2 UNION ALL
    SELECT *, 3 FROM good
    WHERE last_modified > ALL (SELECT last_modified FROM run_2)
)
SELECT event_id, event_time, event_type, coalesce(details, 'null') AS details, last_modified
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
