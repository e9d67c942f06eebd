-- Each exported session line with its outcome, and its values if it loads.
WITH parsed AS (
    SELECT line_id, collection_name,
           CASE WHEN json_valid(line_text)
                THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END
               AS doc
    FROM dump_lines
    WHERE collection_name = 'UserSessions'
),
typed AS (
    SELECT line_id, doc,
           lower(if(json_type(doc, '$.session_id') = 'VARCHAR', doc ->> '$.session_id', NULL))
               AS session_id,
           lower(if(json_type(doc, '$.user_id') = 'VARCHAR', doc ->> '$.user_id', NULL))
               AS user_id,
           try_cast(regexp_extract((doc -> 'start_time') ->> '$."$date"',
               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1) AS TIMESTAMP)
               AS start_time,
           try_cast(regexp_extract((doc -> 'end_time') ->> '$."$date"',
               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1) AS TIMESTAMP)
               AS end_time,
           if(json_type(doc, '$.pages_visited') = 'ARRAY'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.pages_visited[*]')),
              doc ->> '$.pages_visited[*]', NULL) AS pages_visited,
           if(json_type(doc, '$.device') = 'VARCHAR', doc ->> '$.device', NULL) AS device,
           if(json_type(doc, '$.actions') = 'ARRAY'
              AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.actions[*]')),
              doc ->> '$.actions[*]', NULL) AS actions,
           try_cast(regexp_extract((doc -> 'last_modified') ->> '$."$date"',
               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1) AS TIMESTAMP)
               AS last_modified
    FROM parsed
),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT list_has_all(json_keys(doc),
                 ['session_id', 'user_id', 'pages_visited', 'device', 'actions'])
          OR start_time IS NULL OR end_time IS NULL OR last_modified IS NULL THEN 'skipped'
        WHEN regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
         AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
         AND pages_visited IS NOT NULL
         AND device IS NOT NULL
         AND actions IS NOT NULL THEN 'loaded'
        ELSE 'rejected' END AS outcome
    FROM typed
)
SELECT line_id, outcome, * EXCLUDE (line_id, outcome, doc) FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM judged WHERE outcome <> 'loaded'
