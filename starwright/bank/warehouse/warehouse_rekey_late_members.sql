SELECT 'fact_' || process_name AS fact_name, event_id, event_ts, amount,
    coalesce(c.customer_id, f.customer_id) AS customer_id,
    coalesce(c.valid_from, customer_from) AS customer_from,
    coalesce(a.account_id, f.account_id) AS account_id,
    coalesce(a.valid_from, account_from) AS account_from,
    coalesce(h.channel_code, f.channel_code) AS channel_code,
    list_count([c.customer_id, a.account_id, h.channel_code])::INT AS repaired_keys
FROM stored_facts f
LEFT JOIN customer_versions c ON f.customer_sk = 0 AND c.customer_id = named_customer
    AND c.valid_from <= event_ts AND event_ts < coalesce(c.valid_to, 'infinity')
LEFT JOIN account_versions a ON f.account_sk = 0 AND a.account_id = named_account
    AND a.valid_from <= event_ts AND event_ts < coalesce(a.valid_to, 'infinity')
LEFT JOIN channels h ON f.channel_sk = 0 AND h.channel_code = named_channel
