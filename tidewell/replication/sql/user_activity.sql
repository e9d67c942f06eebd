-- Sessions, mean duration and pages per user.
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
sessions AS (
    FROM good
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT user_id,
       count(*) AS total_sessions,
       avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_session_duration,
       sum(len(pages_visited))::BIGINT AS total_pages_viewed
FROM sessions
GROUP BY user_id
