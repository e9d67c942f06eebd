-- The sessions of each ticket's user in the 24 hours before it.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
tickets AS (
    SELECT * REPLACE (lower(ticket_id) AS ticket_id, lower(user_id) AS user_id)
    FROM ticket_docs
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(ticket_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT ticket_id, count(session_id) AS sessions,
       coalesce(sum(len(pages_visited)), 0)::BIGINT AS pages,
       first(session_id ORDER BY start_time DESC, session_id) AS last_session_id,
       first(pages_visited[-1] ORDER BY start_time DESC, session_id) AS last_page
FROM tickets
LEFT JOIN sessions ON sessions.user_id = tickets.user_id
                  AND start_time BETWEEN created_at - INTERVAL 24 HOURS AND created_at
GROUP BY ticket_id
