WITH calendar AS (
    SELECT account_id, unnest(generate_series(
        date_trunc('month', min(event_ts))::DATE,
        last_day((max(max(event_ts)) OVER ())::DATE),
        INTERVAL 1 DAY
    ))::DATE AS date_sk
    FROM postings
    GROUP BY account_id
),
daily AS (
    SELECT c.account_id, date_sk, count(txn_id) AS posting_count,
        sum(coalesce(sum(net), 0)) OVER (PARTITION BY c.account_id ORDER BY date_sk) AS balance
    FROM calendar c
    LEFT JOIN postings p ON p.account_id = c.account_id AND event_ts::DATE = date_sk
    GROUP BY c.account_id, date_sk
)
SELECT account_id, date_trunc('month', date_sk)::DATE AS month_start,
    sum(posting_count)::BIGINT AS posting_count, arg_max(balance, date_sk) AS closing_balance,
    min(balance) AS lowest_balance, avg(balance)::DOUBLE AS average_balance
FROM daily
GROUP BY ALL
