-- The number of documents that break each constraint.
WITH checked AS (
    SELECT 'session_docs' AS source_table, doc_id, r.* FROM session_docs, (VALUES
        ('session_id', 'not_null', session_id IS NOT NULL),
        ('user_id', 'not_null', user_id IS NOT NULL),
        ('start_time', 'not_null', start_time IS NOT NULL),
        ('end_time', 'not_null', end_time IS NOT NULL),
        ('pages_visited', 'not_null', pages_visited IS NOT NULL),
        ('device', 'not_null', device IS NOT NULL),
        ('actions', 'not_null', actions IS NOT NULL),
        ('last_modified', 'not_null', last_modified IS NOT NULL),
        ('session_id', 'uuid',
         regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('user_id', 'uuid',
         regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))
    ) r(column_name, rule_name, holds)
    UNION ALL
    SELECT 'price_docs' AS source_table, doc_id, r.* FROM price_docs, (VALUES
        ('product_id', 'not_null', product_id IS NOT NULL),
        ('price_changes', 'not_null', price_changes IS NOT NULL),
        ('current_price', 'not_null', current_price IS NOT NULL),
        ('currency', 'not_null', currency IS NOT NULL),
        ('last_modified', 'not_null', last_modified IS NOT NULL),
        ('product_id', 'uuid',
         regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('current_price', 'range', abs(current_price) < 99999999.995::DOUBLE),
        ('currency', 'length', length(currency) <= 3)
    ) r(column_name, rule_name, holds)
    UNION ALL
    SELECT 'event_docs' AS source_table, doc_id, r.* FROM event_docs, (VALUES
        ('event_id', 'not_null', event_id IS NOT NULL),
        ('event_time', 'not_null', event_time IS NOT NULL),
        ('event_type', 'not_null', event_type IS NOT NULL),
        ('last_modified', 'not_null', last_modified IS NOT NULL),
        ('event_id', 'uuid',
         regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('event_type', 'length', length(event_type) <= 50)
    ) r(column_name, rule_name, holds)
    UNION ALL
    SELECT 'ticket_docs' AS source_table, doc_id, r.* FROM ticket_docs, (VALUES
        ('ticket_id', 'not_null', ticket_id IS NOT NULL),
        ('user_id', 'not_null', user_id IS NOT NULL),
        ('status', 'not_null', status IS NOT NULL),
        ('issue_type', 'not_null', issue_type IS NOT NULL),
        ('messages', 'not_null', messages IS NOT NULL),
        ('created_at', 'not_null', created_at IS NOT NULL),
        ('updated_at', 'not_null', updated_at IS NOT NULL),
        ('last_modified', 'not_null', last_modified IS NOT NULL),
        ('ticket_id', 'uuid',
         regexp_full_match(ticket_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('user_id', 'uuid',
         regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('status', 'length', length(status) <= 20),
        ('issue_type', 'length', length(issue_type) <= 20)
    ) r(column_name, rule_name, holds)
    UNION ALL
    SELECT 'recommendation_docs' AS source_table, doc_id, r.* FROM recommendation_docs, (VALUES
        ('user_id', 'not_null', user_id IS NOT NULL),
        ('recommended_products', 'not_null', recommended_products IS NOT NULL),
        ('last_updated', 'not_null', last_updated IS NOT NULL),
        ('last_modified', 'not_null', last_modified IS NOT NULL),
        ('user_id', 'uuid',
         regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))
    ) r(column_name, rule_name, holds)
    UNION ALL
    SELECT 'review_docs' AS source_table, doc_id, r.* FROM review_docs, (VALUES
        ('review_id', 'not_null', review_id IS NOT NULL),
        ('user_id', 'not_null', user_id IS NOT NULL),
        ('product_id', 'not_null', product_id IS NOT NULL),
        ('review_text', 'not_null', review_text IS NOT NULL),
        ('rating', 'not_null', rating IS NOT NULL),
        ('moderation_status', 'not_null', moderation_status IS NOT NULL),
        ('flags', 'not_null', flags IS NOT NULL),
        ('submitted_at', 'not_null', submitted_at IS NOT NULL),
        ('last_modified', 'not_null', last_modified IS NOT NULL),
        ('review_id', 'uuid',
         regexp_full_match(review_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('user_id', 'uuid',
         regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('product_id', 'uuid',
         regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('rating', 'range', rating BETWEEN 1 AND 5),
        ('moderation_status', 'length', length(moderation_status) <= 20)
    ) r(column_name, rule_name, holds)
    UNION ALL
    SELECT 'search_docs' AS source_table, doc_id, r.* FROM search_docs, (VALUES
        ('query_id', 'not_null', query_id IS NOT NULL),
        ('user_id', 'not_null', user_id IS NOT NULL),
        ('query_text', 'not_null', query_text IS NOT NULL),
        ('searched_at', 'not_null', searched_at IS NOT NULL),
        ('results_count', 'not_null', results_count IS NOT NULL),
        ('last_modified', 'not_null', last_modified IS NOT NULL),
        ('query_id', 'uuid',
         regexp_full_match(query_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')),
        ('user_id', 'uuid',
         regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))
    ) r(column_name, rule_name, holds)
)
SELECT source_table, column_name, rule_name, count(*) AS violations, min(doc_id) AS first_doc_id
FROM checked
WHERE NOT holds
GROUP BY ALL
