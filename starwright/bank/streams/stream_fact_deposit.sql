SELECT txn_id AS event_id, event_ts, event_ts::DATE AS date_sk, customer_id,
    (
        SELECT max(valid_from) FROM src_core_customer_address_hist
        WHERE customer_id = l.customer_id AND valid_from <= l.event_ts
    ) AS address_from,
    account_id,
    (
        SELECT max(valid_from) FROM src_core_account_status_hist
        WHERE account_id = l.account_id AND valid_from <= l.event_ts
    ) AS status_from,
    coalesce(c.channel_code, 'UNK') AS channel_code, amount, fee_amount
FROM ledger l LEFT JOIN channels c ON c.channel_code = l.channel_code
WHERE txn_type_code = 'DEPOSIT'
