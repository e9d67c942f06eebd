-- The five products that share the most sessions with each product.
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
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS total FROM views
)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
           AS rank_no,
       b.product_id AS other_product_id,
       count(*) AS shared_sessions,
       count(*) / sqrt(a.total * b.total) AS cosine
FROM counted a JOIN counted b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.total, b.total
QUALIFY rank_no <= 5
