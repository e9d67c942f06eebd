-- Sessions whose actions hold each prefix of the funnel as a subsequence.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
spelled AS (
    SELECT start_time::DATE AS session_date, array_to_string([
        list_position(['view', 'add_to_cart', 'checkout', 'purchase'], lower(action))
        FOR action IN actions], '') AS stages
    FROM sessions
    WHERE start_time IS NOT NULL
)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (stages LIKE '%1%') AS viewed,
       count(*) FILTER (stages LIKE '%1%2%') AS carted,
       count(*) FILTER (stages LIKE '%1%2%3%') AS checked_out,
       count(*) FILTER (stages LIKE '%1%2%3%4%') AS purchased
FROM spelled
GROUP BY session_date
