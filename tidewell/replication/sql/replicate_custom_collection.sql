-- Each user's latest verdict on each product after three runs.
WITH good AS (
    SELECT * REPLACE (
        lower(review_id) AS review_id, lower(user_id) AS user_id, lower(product_id) AS product_id
    )
    FROM review_docs
    WHERE last_modified IS NOT NULL
      AND user_id IS NOT NULL
      AND product_id IS NOT NULL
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
SELECT user_id, product_id, review_id, rating, len(flags)::INT AS flag_count, last_modified
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
