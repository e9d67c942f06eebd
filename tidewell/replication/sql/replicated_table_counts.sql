-- The sizes of all tables and views after one load of every valid document.
WITH user_sessions AS (
    FROM session_docs
    WHERE last_modified IS NOT NULL
      AND regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND start_time IS NOT NULL
      AND end_time IS NOT NULL
      AND pages_visited IS NOT NULL
      AND device IS NOT NULL
      AND actions IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC, doc_id DESC) = 1
),
product_price_history AS (
    FROM price_docs
    WHERE last_modified IS NOT NULL
      AND regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND len([c FOR c IN price_changes IF c.price_date IS NULL OR c.price IS NULL]) = 0
      AND abs(current_price) < 99999999.995::DOUBLE
      AND length(currency) <= 3
    QUALIFY row_number() OVER (
        PARTITION BY lower(product_id) ORDER BY last_modified DESC, doc_id DESC) = 1
),
event_logs AS (
    FROM event_docs
    WHERE last_modified IS NOT NULL
      AND regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND event_time IS NOT NULL
      AND json_valid(coalesce(details, 'null'))
      AND length(event_type) <= 50
    QUALIFY row_number() OVER (
        PARTITION BY lower(event_id) ORDER BY last_modified DESC, doc_id DESC) = 1
),
support_tickets AS (
    FROM ticket_docs
    WHERE last_modified IS NOT NULL
      AND regexp_full_match(ticket_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND created_at IS NOT NULL
      AND updated_at IS NOT NULL
      AND messages IS NOT NULL
      AND length(status) <= 20
      AND length(issue_type) <= 20
    QUALIFY row_number() OVER (
        PARTITION BY lower(ticket_id) ORDER BY last_modified DESC, doc_id DESC) = 1
),
user_recommendations AS (
    FROM recommendation_docs
    WHERE last_modified IS NOT NULL
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND last_updated IS NOT NULL
      AND recommended_products IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(user_id) ORDER BY last_modified DESC, doc_id DESC) = 1
),
moderation_queue AS (
    FROM review_docs
    WHERE last_modified IS NOT NULL
      AND regexp_full_match(review_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND submitted_at IS NOT NULL
      AND review_text IS NOT NULL
      AND flags IS NOT NULL
      AND rating BETWEEN 1 AND 5
      AND length(moderation_status) <= 20
    QUALIFY row_number() OVER (
        PARTITION BY lower(review_id) ORDER BY last_modified DESC, doc_id DESC) = 1
),
search_queries AS (
    FROM search_docs
    WHERE last_modified IS NOT NULL
      AND regexp_full_match(query_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND searched_at IS NOT NULL
      AND query_text IS NOT NULL
      AND results_count IS NOT NULL
      AND json_valid(coalesce(filters, 'null'))
    QUALIFY row_number() OVER (
        PARTITION BY lower(query_id) ORDER BY last_modified DESC, doc_id DESC) = 1
)
SELECT 'user_sessions' AS table_name, count(*) AS table_rows FROM user_sessions
UNION ALL SELECT 'product_price_history', count(*) FROM product_price_history
UNION ALL SELECT 'event_logs', count(*) FROM event_logs
UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
UNION ALL SELECT 'user_recommendations', count(*) FROM user_recommendations
UNION ALL SELECT 'moderation_queue', count(*) FROM moderation_queue
UNION ALL SELECT 'search_queries', count(*) FROM search_queries
UNION ALL SELECT 'user_activity', count(DISTINCT lower(user_id)) FROM user_sessions
UNION ALL SELECT 'support_efficiency', count(DISTINCT (status, issue_type)) FROM support_tickets
