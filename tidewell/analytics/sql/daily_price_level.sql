-- Every product's price at the end of every day, averaged per currency.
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
daily AS (
    SELECT day::DATE AS price_day, product_id, currency, arg_max(price, price_date) AS price,
           lag(arg_max(price, price_date)) OVER (PARTITION BY product_id ORDER BY day) AS previous
    FROM generate_series(TIMESTAMP '2024-12-31', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) days(day)
    JOIN points ON price_date < day + INTERVAL 1 DAY
    GROUP BY day, product_id, currency
)
SELECT price_day, currency, count(*) AS products, avg(price) AS mean_price,
       count(*) FILTER (price > previous) AS raised, count(*) FILTER (price < previous) AS lowered
FROM daily
WHERE price_day >= '2025-01-01'
GROUP BY ALL
