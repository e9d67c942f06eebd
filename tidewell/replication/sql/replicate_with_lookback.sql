-- Events after three runs that read 72 hours behind the mark.
WITH good AS (
    SELECT * REPLACE (lower(event_id) AS event_id)
    FROM event_docs
    WHERE last_modified IS NOT NULL
      AND event_id IS NOT NULL
),
run_1 AS (
    SELECT *, 1 AS run_no FROM good WHERE stored_at < '2025-03-01'
),
run_2 AS (
    FROM run_1 UNION ALL
    SELECT *, 2 FROM good
    WHERE stored_at < '2025-03-20'
      AND last_modified > ALL (SELECT last_modified - INTERVAL 72 HOURS FROM run_1)
),
taken AS (
    FROM run_2 UNION ALL
    SELECT *, 3 FROM good
    WHERE last_modified > ALL (SELECT last_modified - INTERVAL 72 HOURS FROM run_2)
)
SELECT event_id, doc_id, event_time, event_type, last_modified, run_no AS written_in_run
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY last_modified DESC, doc_id DESC, run_no) = 1
