-- Open sessions, counted at every start and at the start of its hour.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
kept AS (
    FROM sessions WHERE end_time > start_time
),
instants AS (
    SELECT start_time AS t FROM kept UNION SELECT date_trunc('hour', start_time) FROM kept
),
counted AS (
    SELECT t, count(session_id) AS open, count(*) FILTER (start_time = t) AS started
    FROM instants LEFT JOIN kept ON start_time <= t AND t < end_time
    GROUP BY t
)
SELECT date_trunc('hour', t) AS hour_start, sum(started)::BIGINT AS sessions_started,
       max(open) AS peak_open, first(t ORDER BY open DESC, t) AS peak_at
FROM counted
GROUP BY ALL
