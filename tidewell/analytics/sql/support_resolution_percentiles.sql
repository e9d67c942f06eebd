-- Exact percentiles of the time to close a ticket.
WITH tickets AS (
    SELECT * REPLACE (lower(ticket_id) AS ticket_id, lower(user_id) AS user_id)
    FROM ticket_docs
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(ticket_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
closed AS (
    SELECT *, (epoch_us(updated_at) - epoch_us(created_at)) / 1e6 AS seconds
    FROM tickets
    WHERE status = 'closed' AND updated_at >= created_at
)
SELECT date_trunc('month', created_at)::DATE AS created_month, issue_type, count(*) AS tickets,
       quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.9) AS p90_seconds,
       quantile_cont(seconds, 0.99) AS p99_seconds, max(seconds) AS max_seconds
FROM closed
GROUP BY ALL
