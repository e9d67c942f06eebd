-- The changes of every complete current price list, with their ISO dates.
WITH prices AS (
    SELECT * REPLACE (lower(product_id) AS product_id)
    FROM price_docs
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(product_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
changes AS (
    SELECT product_id, generate_subscripts(price_changes, 1)::INT AS element_no,
           len(price_changes)::INT AS array_length, unnest(price_changes, recursive := true)
    FROM prices
    WHERE len([c FOR c IN price_changes IF c.price_date IS NOT NULL AND isfinite(c.price)])
          = len(price_changes)
)
SELECT product_id, element_no, array_length,
       replace(strftime(price_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_text,
       price_date, price
FROM changes
