-- Twenty iterations of weighted PageRank with a damping of 0.85.
WITH RECURSIVE sessions AS (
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
),
nodes AS (
    SELECT from_page AS page, count(to_page) AS onward, count(*) OVER () AS n
    FROM steps WHERE from_page IS NOT NULL GROUP BY from_page
),
edges AS (
    SELECT from_page, to_page, count(*) / onward AS weight
    FROM steps JOIN nodes ON page = from_page
    WHERE to_page IS NOT NULL
    GROUP BY from_page, to_page, onward
    UNION ALL
    SELECT a.page, b.page, 1 / a.n FROM nodes a, nodes b WHERE a.onward = 0
    UNION ALL
    SELECT page, page, 0 FROM nodes
),
ranks AS (
    SELECT 0 AS iteration, page, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, to_page, n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * weight)
    FROM ranks JOIN edges ON page = from_page
    WHERE iteration < 20
    GROUP BY iteration, to_page, n
)
SELECT page, score FROM ranks WHERE iteration = 20
