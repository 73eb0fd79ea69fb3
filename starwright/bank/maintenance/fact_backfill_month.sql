WITH first_build AS (
    SELECT txn_id AS event_id, account_id, txn_type_code, event_ts, event_ts::DATE AS date_sk,
        amount
    FROM ledger_rows WHERE _ingested_at < '2024-02-01'
    QUALIFY age = min(age) OVER (PARTITION BY txn_id)
),
reloaded AS (
    SELECT n.txn_id AS event_id, n.account_id, n.txn_type_code, n.event_ts,
        n.event_ts::DATE AS date_sk, n.amount,
        CASE
            WHEN o.event_id IS NULL THEN 'added'
            WHEN (o.account_id, o.txn_type_code, o.event_ts, o.amount)
                IS DISTINCT FROM (n.account_id, n.txn_type_code, n.event_ts, n.amount)
                THEN 'changed'
            ELSE 'kept'
        END AS effect
    FROM ledger n LEFT JOIN first_build o ON o.event_id = n.txn_id
    WHERE DATE '2024-01-01' IN (date_trunc('month', n.event_ts), date_trunc('month', o.event_ts))
)
FROM reloaded
UNION ALL
SELECT *, 'kept' FROM first_build ANTI JOIN reloaded USING (event_id)
