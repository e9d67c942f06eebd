-- Gaps, tombstones and disorder per partition.
WITH ordered AS (
    SELECT *, lag(msg_offset) OVER w AS previous, max(sent_at) OVER w AS latest
    FROM topic_messages
    WINDOW w AS (PARTITION BY partition_no ORDER BY msg_offset)
)
SELECT partition_no, count(*) AS message_count, count(*) - count(msg_value) AS tombstones,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_offset > previous + 1) AS gap_count,
       last_offset - first_offset + 1 - message_count AS missing_offsets,
       count(*) FILTER (sent_at < latest) AS out_of_order,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM ordered
GROUP BY partition_no
