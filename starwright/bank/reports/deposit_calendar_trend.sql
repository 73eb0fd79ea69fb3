WITH deposits AS (
    SELECT txn_id, coalesce(c.channel_code, 'UNK') AS channel_code, event_ts::DATE AS date_sk,
        amount
    FROM ledger l LEFT JOIN channels c ON c.channel_code = l.channel_code
    WHERE txn_type_code = 'DEPOSIT' AND event_ts IS NOT NULL
),
calendar AS (
    SELECT channel_code, unnest(
        generate_series(min(min(date_sk)) OVER (), max(max(date_sk)) OVER (), INTERVAL 1 DAY)
    )::DATE AS date_sk
    FROM deposits
    GROUP BY channel_code
),
daily AS (
    SELECT channel_code, date_sk, count(txn_id) AS deposit_count, coalesce(sum(amount), 0) AS amount
    FROM calendar LEFT JOIN deposits USING (channel_code, date_sk)
    GROUP BY ALL
)
SELECT d.*, sum(p.amount) FILTER (p.date_sk > d.date_sk - 7) AS amount_7d,
    sum(p.amount) FILTER (p.date_sk >= date_trunc('month', d.date_sk)) AS amount_mtd,
    sum(p.amount) FILTER (p.date_sk = d.date_sk - 7) AS amount_week_before
FROM daily d JOIN daily p ON p.channel_code = d.channel_code AND p.date_sk <= d.date_sk
GROUP BY ALL
