-- Documents and keys per collection.
SELECT 'session_docs' AS source_table, count(*) AS documents,
       count(DISTINCT lower(session_id)) AS distinct_keys,
       count(*) - count(session_id) AS keyless_documents
FROM session_docs
UNION ALL
SELECT 'price_docs' AS source_table, count(*) AS documents,
       count(DISTINCT lower(product_id)) AS distinct_keys,
       count(*) - count(product_id) AS keyless_documents
FROM price_docs
UNION ALL
SELECT 'event_docs' AS source_table, count(*) AS documents,
       count(DISTINCT lower(event_id)) AS distinct_keys,
       count(*) - count(event_id) AS keyless_documents
FROM event_docs
UNION ALL
SELECT 'ticket_docs' AS source_table, count(*) AS documents,
       count(DISTINCT lower(ticket_id)) AS distinct_keys,
       count(*) - count(ticket_id) AS keyless_documents
FROM ticket_docs
UNION ALL
SELECT 'recommendation_docs' AS source_table, count(*) AS documents,
       count(DISTINCT lower(user_id)) AS distinct_keys,
       count(*) - count(user_id) AS keyless_documents
FROM recommendation_docs
UNION ALL
SELECT 'review_docs' AS source_table, count(*) AS documents,
       count(DISTINCT lower(review_id)) AS distinct_keys,
       count(*) - count(review_id) AS keyless_documents
FROM review_docs
UNION ALL
SELECT 'search_docs' AS source_table, count(*) AS documents,
       count(DISTINCT lower(query_id)) AS distinct_keys,
       count(*) - count(query_id) AS keyless_documents
FROM search_docs
