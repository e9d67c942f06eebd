-- Sessions that three runs leave missing or stale.
WITH good AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE last_modified IS NOT NULL
      AND session_id IS NOT NULL
),
run_1 AS (
    SELECT *, 1 AS run_no FROM good WHERE stored_at < '2025-03-01'
),
run_2 AS (
    FROM run_1 UNION ALL
    SELECT *, 2 FROM good
    WHERE stored_at < '2025-03-20'
      AND last_modified > ALL (SELECT last_modified FROM run_1)
),
taken AS (
    FROM run_2 UNION ALL
    SELECT *, 3 FROM good
    WHERE last_modified > ALL (SELECT last_modified FROM run_2)
),
replica AS (
    FROM taken
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
source AS (
    FROM good
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
)
SELECT s.session_id,
       if(r.session_id IS NULL, 'missing', 'stale') AS problem,
       s.last_modified AS source_modified,
       r.last_modified AS table_modified,
       if(r.session_id IS NULL, NULL, concat_ws(',',
           if(s.actions IS DISTINCT FROM r.actions, 'actions', NULL),
           if(s.device IS DISTINCT FROM r.device, 'device', NULL),
           if(s.end_time IS DISTINCT FROM r.end_time, 'end_time', NULL),
           if(s.last_modified IS DISTINCT FROM r.last_modified, 'last_modified', NULL),
           if(s.pages_visited IS DISTINCT FROM r.pages_visited, 'pages_visited', NULL),
           if(s.start_time IS DISTINCT FROM r.start_time, 'start_time', NULL),
           if(s.user_id IS DISTINCT FROM r.user_id, 'user_id', NULL)
       )) AS changed_columns
FROM source s LEFT JOIN replica r ON s.session_id = r.session_id
WHERE changed_columns IS DISTINCT FROM ''
