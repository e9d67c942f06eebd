-- What readers see before and after an uninterrupted second load.
WITH good AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE last_modified IS NOT NULL
      AND start_time IS NOT NULL
      AND end_time IS NOT NULL
      AND regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND pages_visited IS NOT NULL
      AND device IS NOT NULL
      AND actions IS NOT NULL
),
early AS (
    FROM good WHERE stored_at < '2025-03-01'
),
taken AS (
    SELECT *, unnest(['first', 'stopped', 'retried', 'repeated']) AS stage FROM early
    UNION ALL
    SELECT *, unnest(['retried', 'repeated']) FROM good
    WHERE last_modified > ALL (SELECT last_modified FROM early)
),
seen AS (
    FROM taken
    QUALIFY row_number() OVER (
        PARTITION BY stage, session_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT stage,
       count(session_id) AS table_rows,
       coalesce(sum(len(pages_visited)), 0)::BIGINT AS total_pages,
       max(last_modified) AS high_water_mark
FROM (VALUES ('first'), ('stopped'), ('retried'), ('repeated')) stages(stage)
LEFT JOIN seen USING (stage)
GROUP BY stage
