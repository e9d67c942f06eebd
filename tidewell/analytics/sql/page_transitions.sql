-- Moves between neighbouring pages; null is outside the site.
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
),
steps AS (
    SELECT session_id, path[place] AS from_page, path[place + 1] AS to_page
    FROM paths, range(len(path) + 1) places(place)
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
