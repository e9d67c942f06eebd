-- The newest valid version of each ticket, whenever it was stored.
SELECT lower(ticket_id) AS ticket_id, lower(user_id) AS user_id,
       status, issue_type, messages, created_at, updated_at, last_modified
FROM ticket_docs
WHERE last_modified IS NOT NULL
  AND created_at IS NOT NULL
  AND updated_at IS NOT NULL
  AND messages IS NOT NULL
  AND regexp_full_match(ticket_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
  AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
  AND length(status) <= 20
  AND length(issue_type) <= 20
QUALIFY row_number() OVER (
    PARTITION BY lower(ticket_id) ORDER BY last_modified DESC, doc_id DESC) = 1
