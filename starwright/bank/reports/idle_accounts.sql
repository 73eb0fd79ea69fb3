SELECT a.account_id, a.customer_id, max(event_ts) AS last_event_ts,
    (DATE '2024-03-01' - last_event_ts::DATE)::INTEGER AS idle_days
FROM accounts a
LEFT JOIN business_events e
    ON e.account_id = a.account_id AND process_name != 'account_open' AND event_ts < '2024-03-01'
WHERE status_code = 'ACTIVE' AND opened_at < '2024-01-31'
GROUP BY a.account_id, a.customer_id
HAVING last_event_ts IS NULL OR last_event_ts < '2024-01-31'
