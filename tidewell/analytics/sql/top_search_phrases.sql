-- The ten most frequent phrases per week and category.
WITH searches AS (
    SELECT * REPLACE (lower(query_id) AS query_id, lower(user_id) AS user_id)
    FROM search_docs
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(query_id) ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
phrased AS (
    SELECT *, if(json_valid(filters), filters, NULL) AS doc,
           trim(regexp_replace(lower(query_text), '[[:space:]]+', ' ', 'g'), ' ') AS phrase
    FROM searches
    WHERE searched_at IS NOT NULL AND phrase <> ''
),
counted AS (
    SELECT date_trunc('week', searched_at)::DATE AS week_start,
           if(json_type(doc, '$.category') = 'VARCHAR', doc ->> '$.category', NULL) AS category,
           phrase, count(*) AS searches, count(DISTINCT user_id) AS users,
           count(*) FILTER (results_count = 0) / count(*) AS empty_share
    FROM phrased GROUP BY ALL
)
SELECT week_start, category,
       (row_number() OVER (PARTITION BY week_start, category ORDER BY searches DESC, phrase))::INT
           AS rank_no,
       phrase, searches, users, empty_share
FROM counted
QUALIFY rank_no <= 10
