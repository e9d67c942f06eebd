-- Every ticket's state at every midnight, counted where it is unresolved.
WITH states AS (
    FROM generate_series(TIMESTAMP '2025-01-02', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) d(midnight)
    JOIN ticket_docs ON last_modified < midnight
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY midnight, lower(ticket_id)
        ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT midnight::DATE - 1 AS backlog_date, issue_type, count(*) AS tickets,
       avg(epoch_us(midnight) - epoch_us(created_at)) / 3600e6 AS avg_age_hours
FROM states
WHERE status IN ('open', 'pending')
GROUP BY ALL
