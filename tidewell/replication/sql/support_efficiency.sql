-- Tickets and their mean resolution time per status and issue type.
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
tickets AS (
    FROM good
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT status, issue_type,
       count(*) AS ticket_count,
       avg(epoch_us(updated_at) - epoch_us(created_at)) / 1e6 AS avg_resolution_time
FROM tickets
GROUP BY status, issue_type
