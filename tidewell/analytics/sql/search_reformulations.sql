-- Fruitless searches that the same user followed with a fruitful one.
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
pairs AS (
    SELECT *, lead(phrase) OVER w AS next_phrase, lead(searched_at) OVER w AS next_at,
           lead(results_count) OVER w AS next_count
    FROM phrased
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY searched_at, query_id)
)
SELECT phrase AS failed_phrase, next_phrase, count(*) AS reformulations,
       count(DISTINCT user_id) AS users
FROM pairs
WHERE results_count = 0 AND next_count > 0 AND phrase <> next_phrase
  AND next_at <= searched_at + INTERVAL 300 SECONDS
GROUP BY ALL
