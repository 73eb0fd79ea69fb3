SELECT fact_name AS table_name, count(event_id) AS row_count,
    count(event_id) FILTER (c.customer_id IS NULL OR event_ts IS NULL) AS unknown_customers,
    count(event_id) FILTER (a.account_id IS NULL OR event_ts IS NULL) AS unknown_accounts,
    count(event_id) FILTER (h.channel_code IS NULL) AS unknown_channels,
    if(has_money, coalesce(sum(amount), 0), NULL) AS amount,
    if(has_money, coalesce(sum(fee_amount), 0), NULL) AS fee_amount
FROM processes
LEFT JOIN business_events e USING (process_name)
LEFT JOIN customers c ON c.customer_id = e.customer_id
LEFT JOIN accounts a ON a.account_id = e.account_id
LEFT JOIN channels h ON h.channel_code = e.channel_code
GROUP BY fact_name, has_money
UNION ALL BY NAME (
    SELECT 'dim_customer' AS table_name, count(*) + 1 AS row_count FROM customers
    UNION ALL SELECT 'dim_account', count(*) + 1 FROM accounts
    UNION ALL SELECT 'dim_channel', count(*) + 1 FROM channels
    UNION ALL SELECT 'dim_atm_location', count(*) + 1 FROM sites
    UNION ALL SELECT 'dim_date', count(*) FROM calendar_after_load WHERE load_no = 3
)
