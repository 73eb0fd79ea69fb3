SELECT customer_id, segment_code,
    count(*) FILTER (process_name = 'account_open') AS account_count,
    count(*) FILTER (process_name = 'deposit') AS deposit_count,
    count(*) FILTER (process_name = 'withdrawal') AS withdrawal_count,
    count(*) FILTER (process_name = 'transfer') AS transfer_count,
    count(*) FILTER (process_name = 'balance_view') AS view_count,
    coalesce(sum(amount) FILTER (process_name = 'deposit'), 0) AS deposit_amount,
    coalesce(sum(amount) FILTER (process_name = 'withdrawal'), 0) AS withdrawal_amount,
    coalesce(sum(amount) FILTER (process_name = 'transfer'), 0) AS transfer_amount,
    max(event_ts) FILTER (process_name != 'account_open') AS last_event_ts
FROM customers LEFT JOIN business_events USING (customer_id)
GROUP BY ALL
