-- Documents that lie between the mark without future-dated documents and the real one.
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
    SELECT *, max(last_modified) OVER earlier AS high_water_mark,
           max(last_modified) FILTER (last_modified <= stored_at) OVER earlier AS sound_mark
    FROM docs
    WINDOW earlier AS (
        PARTITION BY source_table ORDER BY date_trunc('hour', stored_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT source_table, doc_id, last_modified, sound_mark, high_water_mark, (
    SELECT first(doc_id ORDER BY stored_at, doc_id) FROM docs
    WHERE docs.source_table = marked.source_table AND docs.last_modified = high_water_mark
) AS set_by_doc_id
FROM marked
WHERE last_modified <= high_water_mark AND (sound_mark IS NULL OR last_modified > sound_mark)
