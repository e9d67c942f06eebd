-- Ten iterations of the chance of reaching the checkout page.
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
    SELECT from_page, count(*) AS visits FROM steps WHERE from_page IS NOT NULL GROUP BY from_page
),
edges AS (
    SELECT from_page, to_page, visits, count(*) / visits AS weight
    FROM steps JOIN nodes USING (from_page)
    GROUP BY from_page, to_page, visits
    UNION ALL
    SELECT from_page, from_page, visits, 0 FROM nodes
),
chances AS (
    SELECT 0 AS iteration, from_page AS page, visits, (page = '/checkout')::DOUBLE AS probability
    FROM nodes
    UNION ALL
    SELECT iteration + 1, from_page, edges.visits,
           if(from_page = '/checkout', 1, sum(weight * probability))
    FROM chances JOIN edges ON page = to_page
    WHERE iteration < 10
    GROUP BY iteration, from_page, edges.visits
)
SELECT page, visits, probability FROM chances WHERE iteration = 10
