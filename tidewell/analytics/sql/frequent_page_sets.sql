-- Frequent sets of pages, grown by intersecting the lists of their sessions.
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
singles AS (
    SELECT page, list(DISTINCT session_id) AS holders, (SELECT count(*) FROM paths) AS total
    FROM paths, unnest(path) views(page)
    GROUP BY page
    HAVING 100 * len(holders) >= greatest(total, 200)
),
sets AS (
    SELECT [page] AS members, holders, total, len(holders) / total AS expected FROM singles
    UNION ALL
    SELECT members || [page], list_intersect(sets.holders, singles.holders) AS shared, sets.total,
           expected * len(singles.holders) / sets.total
    FROM sets JOIN singles ON page > members[-1]
    WHERE len(members) < 4 AND 100 * len(shared) >= greatest(sets.total, 200)
)
SELECT members AS pages, len(holders) AS sessions, len(holders) / total AS support,
       support / expected AS lift
FROM sets
WHERE len(members) > 1
