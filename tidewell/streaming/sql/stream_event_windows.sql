-- Distinct timely events in one-hour windows that start every 15 minutes.
WITH timely AS (
    SELECT DISTINCT lower(event_id), event_time, event_type
    FROM event_docs
    WHERE event_id IS NOT NULL AND abs(epoch_us(stored_at) - epoch_us(event_time)) <= 24 * 3600e6
)
SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - back * INTERVAL 15 MINUTES AS window_start,
       event_type, count(*) AS event_count
FROM timely, range(4) steps(back)
GROUP BY ALL
