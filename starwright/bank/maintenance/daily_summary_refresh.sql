WITH seen AS (
    FROM loads JOIN ledger_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, txn_id)
),
summaries AS (
    SELECT load_no, event_ts::DATE AS date_sk, txn_type_code, channel_code, count(*) AS txn_count,
        coalesce(sum(amount), 0) AS amount, coalesce(sum(fee_amount), 0) AS fee_amount
    FROM seen
    GROUP BY ALL
)
SELECT date_sk, txn_type_code, channel_code, txn_count, amount, fee_amount,
    CASE WHEN count(*) = 3 THEN 1 WHEN bool_or(load_no = 2) THEN 2 ELSE 3 END AS changed_batch
FROM summaries
GROUP BY date_sk, txn_type_code, channel_code, txn_count, amount, fee_amount
HAVING max(load_no) = 3
