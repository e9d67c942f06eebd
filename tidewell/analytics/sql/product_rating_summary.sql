-- Ratings per product, by moderation status.
WITH reviews AS (
    SELECT * REPLACE (
        lower(review_id) AS review_id, lower(user_id) AS user_id, lower(product_id) AS product_id
    )
    FROM review_docs
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(review_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT product_id, count(*) AS reviews,
       count(*) FILTER (moderation_status = 'approved') AS approved,
       count(*) FILTER (moderation_status = 'pending') AS pending,
       count(*) FILTER (moderation_status = 'rejected') AS rejected,
       avg(rating) FILTER (moderation_status = 'approved') AS avg_rating,
       avg(rating) AS avg_rating_all,
       [count(*) FILTER (moderation_status = 'approved' AND rating = 1),
        count(*) FILTER (moderation_status = 'approved' AND rating = 2),
        count(*) FILTER (moderation_status = 'approved' AND rating = 3),
        count(*) FILTER (moderation_status = 'approved' AND rating = 4),
        count(*) FILTER (moderation_status = 'approved' AND rating = 5)] AS stars
FROM reviews
WHERE product_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY product_id
