WITH pairs AS (
    SELECT atm_txn_id, txn_id, min(abs(epoch_us(event_ts) - epoch_us(atm_txn_ts))) AS gap_micros
    FROM src_atm_transaction JOIN src_core_transaction USING (account_id, amount)
    WHERE channel_code = 'ATM' AND txn_type_code IN ('DEPOSIT', 'WITHDRAWAL')
        AND atm_txn_type_code = 'CASH_' || txn_type_code
    GROUP BY atm_txn_id, txn_id
    HAVING gap_micros <= 300_000_000
)
SELECT DISTINCT atm_txn_id, txn_id, gap_micros
FROM src_atm_transaction LEFT JOIN pairs USING (atm_txn_id)
WHERE atm_txn_type_code IN ('CASH_DEPOSIT', 'CASH_WITHDRAWAL')
