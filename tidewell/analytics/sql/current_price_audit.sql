-- Products whose current price is not their latest by date.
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
latest AS (
    SELECT product_id, arg_max(price, price_date) AS latest_price, max(price_date) AS latest_date
    FROM points GROUP BY product_id
)
SELECT product_id,
       CASE WHEN isfinite(prices.current_price) IS NOT TRUE THEN 'no_price'
            WHEN latest_date IS NULL THEN 'no_history'
            WHEN prices.current_price = latest_price THEN NULL
            WHEN prices.current_price = price_changes[-1].price THEN 'out_of_order'
            ELSE 'mismatch' END AS finding,
       if(finding = 'no_price', NULL, prices.current_price) AS current_price,
       latest_price, latest_date
FROM prices LEFT JOIN latest USING (product_id)
WHERE finding IS NOT NULL
