SELECT date_sk, channel_code, count(*) AS withdrawal_count, count(gap_micros) AS preceded_count,
    avg(gap_micros) / 1e6 AS mean_gap_seconds
FROM (
    SELECT txn_id, w.event_ts::DATE AS date_sk, w.channel_code,
        min(epoch_us(w.event_ts) - epoch_us(v.event_ts)) AS gap_micros
    FROM ledger w
    LEFT JOIN app v ON v.customer_id = w.customer_id AND v.event_name = 'BALANCE_VIEW'
        AND v.event_ts BETWEEN w.event_ts - INTERVAL 30 MINUTE AND w.event_ts
    WHERE txn_type_code = 'WITHDRAWAL' AND w.event_ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
