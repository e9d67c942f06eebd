-- Products that are mentioned but have no price document.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
reviews AS (
    SELECT * REPLACE (
        lower(review_id) AS review_id, lower(user_id) AS user_id, lower(product_id) AS product_id
    )
    FROM review_docs
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(review_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
lists AS (
    SELECT * REPLACE (lower(user_id) AS user_id)
    FROM recommendation_docs
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(user_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
views AS (
    SELECT DISTINCT session_id, user_id, start_time, substr(lower(page), 10) AS product_id
    FROM sessions, unnest(pages_visited) visited(page)
    WHERE starts_with(lower(page), '/product/') AND length(page) > 9
),
mentions AS (
    SELECT product_id, 'review' AS kind, review_id FROM reviews
    UNION
    SELECT lower(unnest(recommended_products)), 'list', user_id FROM lists
    UNION
    SELECT product_id, 'session', session_id FROM views
)
SELECT product_id, count(*) FILTER (kind = 'review') AS reviews,
       count(*) FILTER (kind = 'list') AS recommendation_lists,
       count(*) FILTER (kind = 'session') AS sessions
FROM mentions
WHERE product_id <> ''
  AND NOT EXISTS (FROM price_docs p WHERE lower(p.product_id) = mentions.product_id)
GROUP BY product_id
