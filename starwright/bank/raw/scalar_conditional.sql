SELECT txn_id, _ingested_at, coalesce(fee_amount, 0) AS fee_or_zero,
    CASE
        WHEN txn_type_code IN ('DEPOSIT', 'TRANSFER_IN', 'INTEREST') THEN 'in'
        WHEN txn_type_code IN ('WITHDRAWAL', 'TRANSFER_OUT', 'FEE') THEN 'out'
        ELSE 'other'
    END AS direction,
    channel_code = 'ATM' AND fee_amount > 0 AS charged_at_atm,
    if(regexp_full_match(counterparty_account, '[0-9]{1,18}'), counterparty_account, NULL)::BIGINT
        AS counterparty_number,
    try_cast(round(amount) AS BIGINT) AS whole_amount,
    if(event_ts IS NULL OR posted_ts IS NULL, NULL, least(event_ts, posted_ts)) AS earlier_ts,
    if(event_ts IS NULL OR posted_ts IS NULL, NULL, greatest(event_ts, posted_ts)) AS later_ts
FROM src_core_transaction
