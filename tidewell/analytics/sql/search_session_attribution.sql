-- The latest-starting session of its user that contains each search.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
searches AS (
    SELECT * REPLACE (lower(query_id) AS query_id, lower(user_id) AS user_id)
    FROM search_docs
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(query_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT query_id, session_id,
       (epoch_us(searched_at) - epoch_us(start_time)) / 1e6 AS seconds_into_session,
       if(session_id IS NULL, NULL,
          list_contains([lower(action) FOR action IN actions], 'purchase') IS TRUE) AS purchased
FROM searches
LEFT JOIN sessions
       ON sessions.user_id = searches.user_id AND searched_at BETWEEN start_time AND end_time
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY start_time DESC, session_id) = 1
