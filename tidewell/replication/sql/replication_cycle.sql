-- Three strict cycles, walked step by step with each table's mark and keys.
WITH RECURSIVE docs AS (
    SELECT 'session_docs' AS source_table, lower(session_id) AS key,
           doc_id, last_modified, stored_at,
           (start_time IS NOT NULL
            AND end_time IS NOT NULL) IS TRUE AS shaped,
           (regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND pages_visited IS NOT NULL
            AND device IS NOT NULL
            AND actions IS NOT NULL) IS TRUE AS allowed
    FROM session_docs
    UNION ALL
    SELECT 'price_docs' AS source_table, lower(product_id) AS key,
           doc_id, last_modified, stored_at,
           (current_price IS NOT NULL
            AND len([c FOR c IN price_changes IF c.price_date IS NULL OR c.price IS NULL]) = 0
           ) IS TRUE AS shaped,
           (regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND abs(current_price) < 99999999.995::DOUBLE
            AND length(currency) <= 3) IS TRUE AS allowed
    FROM price_docs
    UNION ALL
    SELECT 'event_docs' AS source_table, lower(event_id) AS key,
           doc_id, last_modified, stored_at,
           (event_time IS NOT NULL
            AND json_valid(coalesce(details, 'null'))) IS TRUE AS shaped,
           (regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND length(event_type) <= 50) IS TRUE AS allowed
    FROM event_docs
    UNION ALL
    SELECT 'ticket_docs' AS source_table, lower(ticket_id) AS key,
           doc_id, last_modified, stored_at,
           (created_at IS NOT NULL
            AND updated_at IS NOT NULL) IS TRUE AS shaped,
           (regexp_full_match(ticket_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND length(status) <= 20
            AND length(issue_type) <= 20
            AND messages IS NOT NULL) IS TRUE AS allowed
    FROM ticket_docs
    UNION ALL
    SELECT 'recommendation_docs' AS source_table, lower(user_id) AS key,
           doc_id, last_modified, stored_at,
           (last_updated IS NOT NULL) IS TRUE AS shaped,
           (regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND recommended_products IS NOT NULL) IS TRUE AS allowed
    FROM recommendation_docs
    UNION ALL
    SELECT 'review_docs' AS source_table, lower(review_id) AS key,
           doc_id, last_modified, stored_at,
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
    SELECT 'search_docs' AS source_table, lower(query_id) AS key,
           doc_id, last_modified, stored_at,
           (searched_at IS NOT NULL
            AND json_valid(coalesce(filters, 'null'))) IS TRUE AS shaped,
           (regexp_full_match(query_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            AND query_text IS NOT NULL
            AND results_count IS NOT NULL) IS TRUE AS allowed
    FROM search_docs
),
runs AS (
    FROM (VALUES (1, TIMESTAMP '2025-03-01'), (2, TIMESTAMP '2025-03-20'),
                 (3, TIMESTAMP 'infinity')) r(run_no, cutoff)
),
steps AS (
    FROM unnest(['session_docs', 'price_docs', 'event_docs', 'ticket_docs',
                 'recommendation_docs', 'review_docs', 'search_docs', 'views'])
         WITH ORDINALITY names(step, place)
),
walk AS (
    SELECT 0 AS run_no, place, step, 'done' AS outcome,
           TIMESTAMP '-infinity' AS old_mark, TIMESTAMP '-infinity' AS mark
    FROM steps
    UNION ALL
    SELECT run_no, place, step, outcome, old_mark,
           if(outcome = 'done', greatest(newest, old_mark), old_mark)
    FROM (
        SELECT *, CASE WHEN place > min(if(violated, place, NULL)) OVER () THEN 'blocked'
                       WHEN violated THEN 'failed' ELSE 'done' END AS outcome
        FROM (
            SELECT runs.run_no, place, step, mark AS old_mark,
                   bool_or(NOT allowed) AS violated, max(last_modified) AS newest
            FROM walk
            JOIN runs ON runs.run_no = walk.run_no + 1
            LEFT JOIN docs ON source_table = step AND shaped
                          AND stored_at < cutoff AND last_modified > mark
            GROUP BY ALL
        )
    )
),
loaded AS (
    SELECT run_no, docs.*
    FROM walk
    JOIN runs USING (run_no)
    JOIN docs ON source_table = step AND shaped AND stored_at < cutoff AND last_modified > old_mark
    WHERE outcome = 'done'
),
refreshes AS (
    -- The views are rebuilt from the sessions that had been loaded by then.
    SELECT run_no, count(DISTINCT user_id) AS view_rows
    FROM (
        SELECT walk.run_no, arg_max(lower(user_id), (loaded.last_modified, doc_id)) AS user_id
        FROM walk
        JOIN loaded ON source_table = 'session_docs' AND loaded.run_no <= walk.run_no
        JOIN session_docs USING (doc_id)
        WHERE step = 'views' AND outcome = 'done'
        GROUP BY walk.run_no, key
    )
    GROUP BY run_no
)
SELECT run_no, step, outcome,
       if(step = 'views',
          (SELECT coalesce(arg_max(view_rows, r.run_no), 0) FROM refreshes r
           WHERE r.run_no <= walk.run_no),
          (SELECT count(DISTINCT key) FROM loaded
           WHERE source_table = step AND loaded.run_no <= walk.run_no)) AS target_rows
FROM walk
WHERE run_no > 0
