-- The newest valid version of each key among those that three runs took.
WITH good AS (
    SELECT * REPLACE (lower(product_id) AS product_id)
    FROM price_docs
    WHERE last_modified IS NOT NULL
      AND current_price IS NOT NULL
      AND len(list_filter(price_changes, lambda c: c.price_date IS NULL OR c.price IS NULL)) = 0
      AND regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND abs(current_price) < 99999999.995::DOUBLE
      AND length(currency) <= 3
),
run_1 AS (
    SELECT *, 1 AS run_no FROM good WHERE stored_at < '2025-03-01'
),
run_2 AS (
    FROM run_1 UNION ALL
    SELECT *, 2 FROM good
    WHERE stored_at < '2025-03-20'
      AND last_modified > ALL (SELECT last_modified FROM run_1)
),
taken AS (
    FROM run_2 UNION ALL
    SELECT *, 3 FROM good
    WHERE last_modified > ALL (SELECT last_modified FROM run_2)
)
SELECT product_id, price_changes, current_price::VARCHAR::DECIMAL(10, 2) AS current_price,
       currency, last_modified
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
