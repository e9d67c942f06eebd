-- Offers that their user viewed within a week, by list position.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
views AS (
    SELECT DISTINCT session_id, user_id, start_time, substr(lower(page), 10) AS product_id
    FROM sessions, unnest(pages_visited) visited(page)
    WHERE starts_with(lower(page), '/product/') AND length(page) > 9
),
showings AS (
    SELECT lower(user_id) AS user_id, last_updated, recommended_products AS products
    FROM recommendation_docs
    WHERE user_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(user_id), last_updated ORDER BY doc_id DESC) = 1
),
offered AS (
    SELECT place, EXISTS (
        FROM views
        WHERE views.user_id = showings.user_id AND product_id = lower(product)
          AND start_time >= last_updated
          AND start_time < last_updated + INTERVAL 168 HOURS) AS viewed
    FROM showings, unnest(products) WITH ORDINALITY elements(product, place)
    WHERE product <> ''
)
SELECT place::INT AS list_position, count(*) AS offers, count(*) FILTER (viewed) AS taken,
       taken / offers AS uptake
FROM offered
GROUP BY place
