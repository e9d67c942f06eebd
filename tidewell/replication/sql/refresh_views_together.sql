-- The size of both views after each attempt; the second attempt changes nothing.
WITH good_sessions AS (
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
good_tickets AS (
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
versions AS (
    SELECT 'user_activity' AS view_name, session_id AS key, [user_id] AS grp,
           last_modified, doc_id, stored_at
    FROM good_sessions
    UNION ALL
    SELECT 'support_efficiency', ticket_id, [status, issue_type], last_modified, doc_id, stored_at
    FROM good_tickets
),
attempts AS (
    FROM (VALUES (1), (2), (3)) a(attempt_no),
         (VALUES ('user_activity'), ('support_efficiency')) v(view_name)
),
seen AS (
    FROM attempts JOIN versions USING (view_name)
    WHERE attempt_no = 3 OR stored_at < '2025-03-01'
    QUALIFY row_number() OVER (
        PARTITION BY attempt_no, view_name, key
        ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT attempt_no, view_name, count(DISTINCT grp) AS view_rows, count(key) AS rows_covered
FROM attempts LEFT JOIN seen USING (attempt_no, view_name)
GROUP BY ALL
