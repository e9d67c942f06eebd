-- The products inside each search's price bounds.
WITH searches AS (
    SELECT * REPLACE (lower(query_id) AS query_id, lower(user_id) AS user_id)
    FROM search_docs
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(query_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
prices AS (
    SELECT * REPLACE (lower(product_id) AS product_id)
    FROM price_docs
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(product_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
bounded AS (
    SELECT query_id,
           if(json_type(doc, '$.price_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> '$.price_min' AS DOUBLE), NULL) AS price_min,
           if(json_type(doc, '$.price_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> '$.price_max' AS DOUBLE), NULL) AS price_max
    FROM (SELECT *, if(json_valid(filters), filters, NULL) AS doc FROM searches)
    WHERE price_min IS NOT NULL OR price_max IS NOT NULL
)
SELECT query_id, price_min, price_max, count(current_price) AS products,
       min(current_price) AS lowest_price
FROM bounded
LEFT JOIN (FROM prices WHERE isfinite(current_price))
       ON current_price BETWEEN coalesce(price_min, '-inf') AND coalesce(price_max, 'inf')
GROUP BY ALL
