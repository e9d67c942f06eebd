-- Documents at or below the mark of the hour in which they were stored.
WITH docs AS (
    SELECT 'session_docs' AS source_table, doc_id, last_modified, stored_at FROM session_docs
    UNION ALL
    SELECT 'price_docs', doc_id, last_modified, stored_at FROM price_docs
    UNION ALL
    SELECT 'event_docs', doc_id, last_modified, stored_at FROM event_docs
    UNION ALL
    SELECT 'ticket_docs', doc_id, last_modified, stored_at FROM ticket_docs
    UNION ALL
    SELECT 'recommendation_docs', doc_id, last_modified, stored_at FROM recommendation_docs
    UNION ALL
    SELECT 'review_docs', doc_id, last_modified, stored_at FROM review_docs
    UNION ALL
    SELECT 'search_docs', doc_id, last_modified, stored_at FROM search_docs
),
marked AS (
    SELECT source_table, doc_id, last_modified, max(last_modified) OVER (
        PARTITION BY source_table ORDER BY date_trunc('hour', stored_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS high_water_mark
    FROM docs
)
SELECT *, (epoch_us(high_water_mark) - epoch_us(last_modified)) / 1e6 AS behind_seconds
FROM marked
WHERE last_modified <= high_water_mark
