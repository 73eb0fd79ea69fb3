SELECT txn_id AS event_id, account_id, txn_type_code, event_ts, event_ts::DATE AS date_sk, amount,
    fee_amount, min(load_no) OVER (PARTITION BY txn_id) AS first_batch, load_no AS last_batch
FROM ledger_rows JOIN loads ON since <= _ingested_at AND _ingested_at < until
QUALIFY age = min(age) OVER (PARTITION BY txn_id)
