-- Decisions and waiting times per flag.
WITH reviews AS (
    SELECT * REPLACE (
        lower(review_id) AS review_id, lower(user_id) AS user_id, lower(product_id) AS product_id
    )
    FROM review_docs
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(review_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
flagged AS (
    SELECT DISTINCT review_id, lower(element) AS flag
    FROM reviews, unnest(flags) elements(element)
    WHERE element <> ''
),
decisions AS (
    SELECT lower(review_id) AS review_id, min(last_modified) AS decided_at
    FROM review_docs
    WHERE moderation_status IN ('approved', 'rejected')
    GROUP BY ALL
)
SELECT flag, count(*) AS reviews,
       count(*) FILTER (moderation_status IN ('approved', 'rejected')) AS decided,
       count(*) FILTER (moderation_status = 'rejected') / nullif(decided, 0) AS rejection_rate,
       avg(epoch_us(decided_at) - epoch_us(submitted_at))
           FILTER (moderation_status IN ('approved', 'rejected')) / 3600e6 AS avg_wait_hours
FROM reviews LEFT JOIN flagged USING (review_id) LEFT JOIN decisions USING (review_id)
GROUP BY flag
