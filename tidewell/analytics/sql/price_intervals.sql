-- Stretches of time with one price.
WITH prices AS (
    SELECT * REPLACE (lower(product_id) AS product_id)
    FROM price_docs
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(product_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
points AS (
    SELECT product_id, currency, change.price_date, arg_max(change.price, place) AS price
    FROM prices, unnest(price_changes) WITH ORDINALITY changes(change, place)
    WHERE change.price_date IS NOT NULL AND isfinite(change.price)
    GROUP BY ALL
),
turns AS (
    FROM points
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY price_date)
)
SELECT product_id, price_date AS valid_from, lead(price_date) OVER w AS valid_to, price, currency,
       price / nullif(lag(price) OVER w, 0) AS change_ratio
FROM turns
WINDOW w AS (PARTITION BY product_id ORDER BY price_date)
