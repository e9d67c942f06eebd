-- The newest valid version of each key among those that three runs took.
WITH good AS (
    SELECT * REPLACE (
        lower(review_id) AS review_id, lower(user_id) AS user_id, lower(product_id) AS product_id
    )
    FROM review_docs
    WHERE last_modified IS NOT NULL
      AND submitted_at IS NOT NULL
      AND regexp_full_match(review_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(product_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND review_text IS NOT NULL
      AND flags IS NOT NULL
      AND rating BETWEEN 1 AND 5
      AND length(moderation_status) <= 20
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
SELECT review_id, user_id, product_id, review_text, rating, moderation_status, flags,
       submitted_at, last_modified
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
