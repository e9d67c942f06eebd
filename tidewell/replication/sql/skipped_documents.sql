-- Documents that cannot be shaped into rows, with the columns at fault.
WITH checked AS (
    SELECT 'session_docs' AS source_table, doc_id, concat_ws(',',
        if(end_time IS NOT NULL, NULL, 'end_time'),
        if(last_modified IS NOT NULL, NULL, 'last_modified'),
        if(start_time IS NOT NULL, NULL, 'start_time')) AS bad_columns
    FROM session_docs
    UNION ALL
    SELECT 'price_docs' AS source_table, doc_id, concat_ws(',',
        if(current_price IS NOT NULL, NULL, 'current_price'),
        if(last_modified IS NOT NULL, NULL, 'last_modified'),
        if(len(list_filter(price_changes, lambda c: c.price_date IS NULL OR c.price IS NULL)) = 0,
           NULL, 'price_changes')) AS bad_columns
    FROM price_docs
    UNION ALL
    SELECT 'event_docs' AS source_table, doc_id, concat_ws(',',
        if(json_valid(coalesce(details, 'null')), NULL, 'details'),
        if(event_time IS NOT NULL, NULL, 'event_time'),
        if(last_modified IS NOT NULL, NULL, 'last_modified')) AS bad_columns
    FROM event_docs
    UNION ALL
    SELECT 'ticket_docs' AS source_table, doc_id, concat_ws(',',
        if(created_at IS NOT NULL, NULL, 'created_at'),
        if(last_modified IS NOT NULL, NULL, 'last_modified'),
        if(updated_at IS NOT NULL, NULL, 'updated_at')) AS bad_columns
    FROM ticket_docs
    UNION ALL
    SELECT 'recommendation_docs' AS source_table, doc_id, concat_ws(',',
        if(last_modified IS NOT NULL, NULL, 'last_modified'),
        if(last_updated IS NOT NULL, NULL, 'last_updated')) AS bad_columns
    FROM recommendation_docs
    UNION ALL
    SELECT 'review_docs' AS source_table, doc_id, concat_ws(',',
        if(last_modified IS NOT NULL, NULL, 'last_modified'),
        if(submitted_at IS NOT NULL, NULL, 'submitted_at')) AS bad_columns
    FROM review_docs
    UNION ALL
    SELECT 'search_docs' AS source_table, doc_id, concat_ws(',',
        if(json_valid(coalesce(filters, 'null')), NULL, 'filters'),
        if(last_modified IS NOT NULL, NULL, 'last_modified'),
        if(searched_at IS NOT NULL, NULL, 'searched_at')) AS bad_columns
    FROM search_docs
)
FROM checked WHERE bad_columns <> ''
