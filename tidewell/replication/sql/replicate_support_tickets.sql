-- The newest valid version of each key among those that three runs took.
WITH good AS (
    SELECT * REPLACE (lower(ticket_id) AS ticket_id, lower(user_id) AS user_id)
    FROM ticket_docs
    WHERE last_modified IS NOT NULL
      AND created_at IS NOT NULL
      AND updated_at IS NOT NULL
      AND regexp_full_match(ticket_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND length(status) <= 20
      AND length(issue_type) <= 20
      AND messages IS NOT NULL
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
SELECT ticket_id, user_id, status, issue_type, messages, created_at, updated_at, last_modified
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY ticket_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
