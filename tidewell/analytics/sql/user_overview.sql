-- One row per user across five collections.
WITH sessions AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(session_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
tickets AS (
    SELECT * REPLACE (lower(ticket_id) AS ticket_id, lower(user_id) AS user_id)
    FROM ticket_docs
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(ticket_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
reviews AS (
    SELECT * REPLACE (
        lower(review_id) AS review_id, lower(user_id) AS user_id, lower(product_id) AS product_id
    )
    FROM review_docs
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(review_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
searches AS (
    SELECT * REPLACE (lower(query_id) AS query_id, lower(user_id) AS user_id)
    FROM search_docs
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(query_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
lists AS (
    SELECT * REPLACE (lower(user_id) AS user_id)
    FROM recommendation_docs
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(user_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT user_id, coalesce(s.n, 0) AS sessions, last_session_at, coalesce(t.n, 0) AS tickets,
       coalesce(unresolved, 0) AS unresolved_tickets, coalesce(r.n, 0) AS reviews, avg_rating,
       coalesce(q.n, 0) AS searches, coalesce(len(recommended_products), 0)::INT AS recommended
FROM (SELECT user_id, count(*) AS n, max(start_time) AS last_session_at
      FROM sessions GROUP BY ALL) s
FULL JOIN (SELECT user_id, count(*) AS n,
                  count(*) FILTER (status IN ('open', 'pending')) AS unresolved
           FROM tickets GROUP BY ALL) t USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS n, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
           FROM reviews GROUP BY ALL) r USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS n FROM searches GROUP BY ALL) q USING (user_id)
FULL JOIN lists USING (user_id)
WHERE user_id IS NOT NULL
