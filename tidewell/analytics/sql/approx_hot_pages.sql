-- The pages with at least 0.5% of all views.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
paths AS (
    SELECT session_id, [lower(page) FOR page IN pages_visited IF page <> ''] AS path
    FROM sessions
    WHERE len(path) > 0
)
SELECT page, count(*) AS approx_views, (sum(count(*)) OVER ())::BIGINT AS total_views
FROM paths, unnest(path) views(page)
GROUP BY page
QUALIFY 200 * approx_views >= total_views
