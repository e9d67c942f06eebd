-- Sessions whose newest loadable version has a padded id or an absent list, once mended.
WITH mended AS (
    SELECT * REPLACE (
               lower(trim(session_id, ' ')) AS session_id,
               lower(trim(user_id, ' ')) AS user_id,
               coalesce(pages_visited, []) AS pages_visited,
               coalesce(actions, []) AS actions),
           contains(session_id || user_id, ' ') OR pages_visited IS NULL OR actions IS NULL
               AS was_bad
    FROM session_docs
),
newest AS (
    FROM mended
    WHERE last_modified IS NOT NULL
      AND start_time IS NOT NULL
      AND end_time IS NOT NULL
      AND device IS NOT NULL
      AND regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY last_modified DESC, doc_id DESC) = 1
)
SELECT session_id, user_id, start_time, end_time, pages_visited, device, actions, last_modified
FROM newest
WHERE was_bad
