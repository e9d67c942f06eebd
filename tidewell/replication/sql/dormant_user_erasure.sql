-- The newest version of every key, unless its user was last seen before March.
WITH versions(source_table, row_key, user_id, last_modified, doc_id) AS (
    SELECT 'session_docs', session_id, user_id, last_modified, doc_id FROM session_docs
    UNION ALL
    SELECT 'ticket_docs', ticket_id, user_id, last_modified, doc_id FROM ticket_docs
    UNION ALL
    SELECT 'recommendation_docs', user_id, user_id, last_modified, doc_id FROM recommendation_docs
    UNION ALL
    SELECT 'review_docs', review_id, user_id, last_modified, doc_id FROM review_docs
    UNION ALL
    SELECT 'search_docs', query_id, user_id, last_modified, doc_id FROM search_docs
),
newest AS (
    SELECT source_table, lower(row_key) AS row_key, lower(user_id) AS user_id, last_modified
    FROM versions
    WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_table, lower(row_key)
        ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
FROM newest ANTI JOIN (
    SELECT user_id FROM newest GROUP BY user_id HAVING max(last_modified) < '2025-03-01'
) USING (user_id)
