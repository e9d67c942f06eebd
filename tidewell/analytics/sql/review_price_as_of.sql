-- The last price of each review's product up to its submission.
WITH prices AS (
    SELECT * REPLACE (lower(product_id) AS product_id)
    FROM price_docs
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(product_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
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
points AS (
    SELECT product_id, currency, change.price_date, arg_max(change.price, place) AS price
    FROM prices, unnest(price_changes) WITH ORDINALITY changes(change, place)
    WHERE change.price_date IS NOT NULL AND isfinite(change.price)
    GROUP BY ALL
)
SELECT review_id, reviews.product_id, rating, price, price_date, currency
FROM reviews
LEFT JOIN points ON points.product_id = reviews.product_id AND price_date <= submitted_at
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY price_date DESC) = 1
