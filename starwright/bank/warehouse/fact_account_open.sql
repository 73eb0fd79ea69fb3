SELECT event_id, event_ts, date_sk, customer_sk, account_sk, channel_sk, 1::BIGINT AS account_cnt,
    customer_id, customer_from, account_id, account_from, channel_code
FROM stored_facts
WHERE process_name = 'account_open'
