-- Distinct users in the 1, 7 and 28 days up to each active date.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
visits AS (
    SELECT user_id, start_time::DATE AS day FROM sessions
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT activity_date,
       count(*) FILTER (day = activity_date) AS sessions,
       count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS activity_date FROM visits)
JOIN visits ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
