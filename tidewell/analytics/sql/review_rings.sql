-- The transitive closure of users who posted the same text.
WITH RECURSIVE reviews AS (
    SELECT * REPLACE (
        lower(review_id) AS review_id, lower(user_id) AS user_id, lower(product_id) AS product_id
    )
    FROM review_docs
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(review_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
posts AS (
    SELECT DISTINCT user_id, review_text FROM reviews WHERE length(review_text) >= 30
),
links AS (
    SELECT a.user_id, b.user_id AS other, review_text
    FROM posts a JOIN posts b USING (review_text)
    WHERE a.user_id <> b.user_id
),
reach AS (
    SELECT user_id, user_id AS other FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other
),
rings AS (
    SELECT user_id, min(other) AS ring_id, count(*) AS ring_users FROM reach GROUP BY user_id
),
texts AS (
    SELECT ring_id, count(DISTINCT review_text) AS ring_texts
    FROM links JOIN rings USING (user_id) GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_texts FROM rings JOIN texts USING (ring_id)
