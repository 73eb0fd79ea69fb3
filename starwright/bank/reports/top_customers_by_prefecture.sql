WITH monthly AS (
    SELECT date_trunc('month', event_ts)::DATE AS month_start, prefecture_code, customer_id,
        count(*) AS deposit_count, coalesce(sum(amount), 0) AS amount
    FROM ledger LEFT JOIN last_addresses USING (customer_id)
    WHERE txn_type_code = 'DEPOSIT' AND customer_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, prefecture_code,
    (row_number() OVER (peers ORDER BY amount DESC, customer_id))::INTEGER AS place,
    customer_id, deposit_count, amount,
    amount::DOUBLE / nullif(sum(amount) OVER peers, 0)::DOUBLE AS share
FROM monthly
WINDOW peers AS (PARTITION BY month_start, prefecture_code)
QUALIFY place <= 10
