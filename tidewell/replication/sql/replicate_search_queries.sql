-- The newest valid version of each key among those that three runs took.
WITH good AS (
    SELECT * REPLACE (lower(query_id) AS query_id, lower(user_id) AS user_id)
    FROM search_docs
    WHERE last_modified IS NOT NULL
      AND searched_at IS NOT NULL
      AND json_valid(coalesce(filters, 'null'))
      AND regexp_full_match(query_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND query_text IS NOT NULL
      AND results_count IS NOT NULL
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
SELECT query_id, user_id, query_text, searched_at, coalesce(filters, 'null') AS filters,
       results_count, last_modified
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY query_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
