SELECT event_id, event_ts, date_sk, customer_sk, account_sk, channel_sk,
    amount, fee_amount, dest_bank_code, dest_branch_code,
    customer_id, customer_from, account_id, account_from, channel_code
FROM stored_facts
WHERE process_name = 'transfer'
