WITH settled AS (
    SELECT transfer_id, debit_account_id AS account_id, initiated_ts::DATE AS date_sk, amount,
        row_number() OVER (
            PARTITION BY account_id, date_sk, amount ORDER BY initiated_ts, transfer_id
        ) AS turn
    FROM transfers
    WHERE status_code = 'SETTLED'
),
outgoing AS (
    SELECT txn_id, account_id, event_ts::DATE AS date_sk, amount,
        row_number() OVER (PARTITION BY account_id, date_sk, amount ORDER BY event_ts, txn_id)
            AS turn
    FROM ledger
    WHERE txn_type_code = 'TRANSFER_OUT'
)
SELECT transfer_id, txn_id,
    CASE
        WHEN txn_id IS NULL THEN 'order_only'
        WHEN transfer_id IS NULL THEN 'ledger_only'
        ELSE 'paired'
    END AS match_type,
    account_id, date_sk, amount
FROM settled FULL JOIN outgoing USING (account_id, date_sk, amount, turn)
