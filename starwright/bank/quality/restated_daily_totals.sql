WITH reported AS (
    SELECT true AS is_first, event_ts::DATE AS date_sk, amount
    FROM ledger_rows r
    WHERE txn_type_code = 'DEPOSIT' AND age = (
        SELECT min(age) FROM ledger_rows
        WHERE txn_id = r.txn_id AND _ingested_at < r.event_ts::DATE + INTERVAL 30 HOUR
    )
    UNION ALL
    SELECT false, event_ts::DATE, amount
    FROM ledger
    WHERE txn_type_code = 'DEPOSIT' AND event_ts IS NOT NULL
)
SELECT date_sk, count(*) FILTER (is_first) AS first_count,
    coalesce(sum(amount) FILTER (is_first), 0) AS first_amount,
    count(*) FILTER (NOT is_first) AS final_count,
    coalesce(sum(amount) FILTER (NOT is_first), 0) AS final_amount,
    first_count != final_count OR first_amount != final_amount AS is_restated
FROM reported
GROUP BY date_sk
