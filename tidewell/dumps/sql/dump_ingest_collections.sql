-- The number of exported lines with each outcome.
WITH parsed AS (
    SELECT line_id, collection_name,
           CASE WHEN json_valid(line_text)
                THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END
               AS doc
    FROM dump_lines
),
required AS (
    FROM (VALUES
        ('UserSessions', ['start_time', 'end_time', 'last_modified'],
         ['session_id', 'user_id', 'pages_visited', 'device', 'actions']),
        ('ProductPriceHistory', ['last_modified'],
         ['product_id', 'price_changes', 'current_price', 'currency']),
        ('EventLogs', ['timestamp', 'last_modified'],
         ['event_id', 'event_type', 'details']),
        ('SupportTickets', ['created_at', 'updated_at', 'last_modified'],
         ['ticket_id', 'user_id', 'status', 'issue_type', 'messages']),
        ('UserRecommendations', ['last_updated', 'last_modified'],
         ['user_id', 'recommended_products']),
        ('ModerationQueue', ['submitted_at', 'last_modified'],
         ['review_id', 'user_id', 'product_id', 'review_text', 'rating',
          'moderation_status', 'flags']),
        ('SearchQueries', ['timestamp', 'last_modified'],
         ['query_id', 'user_id', 'query_text', 'filters', 'results_count'])
    ) r(collection_name, times, others)
)
SELECT collection_name,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN NOT list_has_all(json_keys(doc), times || others) THEN 'missing_field'
            WHEN len(times) > list_count([try_cast(regexp_extract((doc -> name) ->> '$."$date"',
                '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1) AS TIMESTAMP)
                FOR name IN times]) THEN 'bad_date'
            ELSE 'staged' END AS outcome,
       count(*) AS line_count,
       min(line_id) AS first_line_id
FROM parsed LEFT JOIN required USING (collection_name)
GROUP BY ALL
