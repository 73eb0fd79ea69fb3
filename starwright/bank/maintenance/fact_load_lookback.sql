WITH seen AS (
    SELECT transfer_id AS event_id, initiated_ts AS event_ts, initiated_ts::DATE AS date_sk,
        debit_account_id, amount, status_code, load_no
    FROM loads JOIN transfer_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, transfer_id)
),
after_first AS (FROM seen WHERE load_no = 1),
after_second AS (
    FROM (
        FROM after_first
        UNION ALL
        FROM seen WHERE load_no = 2 AND event_ts + INTERVAL 72 HOUR
            > (SELECT coalesce(max(event_ts), '1900-01-01') FROM after_first)
    )
    QUALIFY load_no = max(load_no) OVER (PARTITION BY event_id)
)
FROM (
    FROM after_second
    UNION ALL
    FROM seen WHERE load_no = 3 AND event_ts + INTERVAL 72 HOUR
        > (SELECT coalesce(max(event_ts), '1900-01-01') FROM after_second)
)
QUALIFY load_no = max(load_no) OVER (PARTITION BY event_id)
