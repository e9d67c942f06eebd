-- Each table's mark at three cutoffs, and the documents on either side of it.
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
sources AS (
    FROM unnest(['session_docs', 'price_docs', 'event_docs', 'ticket_docs',
                 'recommendation_docs', 'review_docs', 'search_docs']) names(source_table)
),
marks AS (
    SELECT source_table, cutoff, (
        SELECT max(last_modified) FROM docs
        WHERE docs.source_table = sources.source_table AND stored_at < cutoff) AS high_water_mark
    FROM sources, unnest(['2025-01-01', '2025-03-01', '2025-03-20']::TIMESTAMP[]) c(cutoff)
)
SELECT source_table, cutoff, high_water_mark,
       count(*) FILTER (last_modified > coalesce(high_water_mark, '-infinity')) AS waiting,
       count(*) FILTER (stored_at >= cutoff AND last_modified <= high_water_mark) AS passed_over
FROM marks LEFT JOIN docs USING (source_table)
GROUP BY ALL
