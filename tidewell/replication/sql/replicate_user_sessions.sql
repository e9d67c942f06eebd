-- The newest valid version of each key among those that three runs took.
WITH good AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE last_modified IS NOT NULL
      AND start_time IS NOT NULL
      AND end_time IS NOT NULL
      AND regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND pages_visited IS NOT NULL
      AND device IS NOT NULL
      AND actions IS NOT NULL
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
SELECT session_id, user_id, start_time, end_time, pages_visited, device, actions, last_modified
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
