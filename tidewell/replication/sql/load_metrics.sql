-- What each of three runs reads, sets aside, inserts and updates.
WITH docs AS (
    SELECT 'session_docs' AS source_table, lower(session_id) AS key, last_modified, stored_at,
           (start_time IS NOT NULL
            AND end_time IS NOT NULL) IS TRUE AS shaped,
           (regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND pages_visited IS NOT NULL
            AND device IS NOT NULL
            AND actions IS NOT NULL) IS TRUE AS allowed
    FROM session_docs
    UNION ALL
    SELECT 'price_docs' AS source_table, lower(product_id) AS key, last_modified, stored_at,
           (current_price IS NOT NULL
            AND len([c FOR c IN price_changes IF c.price_date IS NULL OR c.price IS NULL]) = 0
           ) IS TRUE AS shaped,
           (regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND abs(current_price) < 99999999.995::DOUBLE
            AND length(currency) <= 3) IS TRUE AS allowed
    FROM price_docs
    UNION ALL
    SELECT 'event_docs' AS source_table, lower(event_id) AS key, last_modified, stored_at,
           (event_time IS NOT NULL
            AND json_valid(coalesce(details, 'null'))) IS TRUE AS shaped,
           (regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND length(event_type) <= 50) IS TRUE AS allowed
    FROM event_docs
    UNION ALL
    SELECT 'ticket_docs' AS source_table, lower(ticket_id) AS key, last_modified, stored_at,
           (created_at IS NOT NULL
            AND updated_at IS NOT NULL) IS TRUE AS shaped,
           (regexp_full_match(ticket_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND length(status) <= 20
            AND length(issue_type) <= 20
            AND messages IS NOT NULL) IS TRUE AS allowed
    FROM ticket_docs
    UNION ALL
    SELECT 'recommendation_docs' AS source_table, lower(user_id) AS key, last_modified, stored_at,
           (last_updated IS NOT NULL) IS TRUE AS shaped,
           (regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND recommended_products IS NOT NULL) IS TRUE AS allowed
    FROM recommendation_docs
    UNION ALL
    SELECT 'review_docs' AS source_table, lower(review_id) AS key, last_modified, stored_at,
           (submitted_at IS NOT NULL) IS TRUE AS shaped,
           (regexp_full_match(review_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND review_text IS NOT NULL
            AND flags IS NOT NULL
            AND rating BETWEEN 1 AND 5
            AND length(moderation_status) <= 20) IS TRUE AS allowed
    FROM review_docs
    UNION ALL
    SELECT 'search_docs' AS source_table, lower(query_id) AS key, last_modified, stored_at,
           (searched_at IS NOT NULL
            AND json_valid(coalesce(filters, 'null'))) IS TRUE AS shaped,
           (regexp_full_match(query_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND query_text IS NOT NULL
            AND results_count IS NOT NULL) IS TRUE AS allowed
    FROM search_docs
),
sources AS (
    FROM unnest(['session_docs', 'price_docs', 'event_docs', 'ticket_docs',
                 'recommendation_docs', 'review_docs', 'search_docs']) names(source_table)
),
runs AS (
    FROM (VALUES (1, TIMESTAMP '2025-03-01'), (2, TIMESTAMP '2025-03-20'),
                 (3, TIMESTAMP 'infinity')) r(run_no, cutoff)
),
marks AS (
    -- A run takes every valid document above the mark, so the next mark is the greatest it saw.
    SELECT run_no, cutoff, source_table, (
        SELECT coalesce(max(last_modified), '-infinity') FROM docs d, runs before
        WHERE before.run_no = runs.run_no - 1 AND d.source_table = sources.source_table
          AND stored_at < before.cutoff AND shaped AND allowed) AS mark
    FROM runs, sources
),
taken AS (
    SELECT *, min(run_no) FILTER (shaped AND allowed) OVER (PARTITION BY source_table, key) AS since
    FROM marks JOIN docs USING (source_table)
    WHERE stored_at < cutoff AND last_modified > mark
)
SELECT run_no, source_table,
       count(shaped) AS docs_read,
       count(*) FILTER (NOT shaped) AS docs_skipped,
       count(*) FILTER (shaped AND NOT allowed) AS docs_rejected,
       count(DISTINCT key) FILTER (shaped AND allowed AND since = run_no) AS keys_inserted,
       count(DISTINCT key) FILTER (shaped AND allowed AND since < run_no) AS keys_updated
FROM marks LEFT JOIN taken USING (run_no, source_table)
GROUP BY ALL
