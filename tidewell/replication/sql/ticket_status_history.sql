-- The periods in which a ticket kept its status and issue type.
WITH versions AS (
    SELECT lower(ticket_id) AS ticket_id, last_modified,
           arg_max([status, issue_type], doc_id) AS state
    FROM ticket_docs
    WHERE ticket_id IS NOT NULL AND last_modified IS NOT NULL
    GROUP BY ALL
),
turns AS (
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticket_id ORDER BY last_modified)
)
SELECT ticket_id, (row_number() OVER w)::INT AS period_no, state[1] AS status,
       state[2] AS issue_type, last_modified AS valid_from, lead(last_modified) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY ticket_id ORDER BY last_modified)
