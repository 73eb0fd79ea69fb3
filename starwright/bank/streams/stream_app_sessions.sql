WITH instants AS (
    SELECT customer_id, event_ts, count(*) AS event_count,
        count(*) FILTER (event_name = 'BALANCE_VIEW') AS view_count,
        event_ts >= INTERVAL 30 MINUTE
            + lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts) AS follows_pause
    FROM (SELECT DISTINCT event_id, customer_id, event_ts, event_name FROM src_app_event)
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY customer_id, event_ts
)
SELECT customer_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    sum(event_count)::BIGINT AS event_count, sum(view_count)::BIGINT AS view_count
FROM (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY event_ts) AS pauses
    FROM instants
)
GROUP BY customer_id, pauses
