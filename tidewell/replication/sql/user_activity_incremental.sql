-- The differences between full refreshes of the activity view after each run.
WITH good AS (
    SELECT * REPLACE (lower(session_id) AS session_id, lower(user_id) AS user_id)
    FROM session_docs
    WHERE last_modified IS NOT NULL
      AND start_time IS NOT NULL
      AND end_time IS NOT NULL
      AND regexp_full_match(session_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND pages_visited IS NOT NULL
      AND device IS NOT NULL
      AND actions IS NOT NULL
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
states AS (
    SELECT taken.*, after::INT AS after FROM taken, range(1, 4) r(after)
    WHERE run_no <= after
    QUALIFY row_number() OVER (
        PARTITION BY after, session_id ORDER BY last_modified DESC NULLS LAST, doc_id DESC) = 1
),
refreshed AS (
    SELECT after, user_id, count(*) AS n, sum(len(pages_visited)) AS pages,
           sum(epoch_us(end_time) - epoch_us(start_time)) AS micros
    FROM states GROUP BY ALL
)
SELECT coalesce(new.after, old.after + 1) AS run_no,
       coalesce(new.user_id, old.user_id) AS user_id,
       CASE WHEN old.n IS NULL THEN 'insert' WHEN new.n IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       coalesce(new.n, 0) AS total_sessions,
       new.micros / new.n / 1e6 AS avg_session_duration,
       coalesce(new.pages, 0)::BIGINT AS total_pages_viewed
FROM refreshed new
FULL JOIN refreshed old ON new.user_id = old.user_id AND new.after = old.after + 1
WHERE run_no <= 3
  AND [new.n, new.micros, new.pages] IS DISTINCT FROM [old.n, old.micros, old.pages]
