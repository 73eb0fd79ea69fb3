SELECT process_name, event_id, event_ts, e.customer_id, legal_name AS customer_name, e.account_id,
    account_type_code, prefecture_code, channel_name, amount
FROM placed_events e
LEFT JOIN customers c ON c.customer_id = e.customer_id
LEFT JOIN accounts a ON a.account_id = e.account_id
LEFT JOIN channels h ON h.channel_code = e.channel_code
