WITH described AS (
    SELECT year(event_ts) AS year, month(event_ts) AS month, prefecture_code,
        code_name AS account_type_name, process_name, amount
    FROM business_events e
    LEFT JOIN customers c ON c.customer_id = e.customer_id AND event_ts IS NOT NULL
    LEFT JOIN last_addresses h ON h.customer_id = c.customer_id
    LEFT JOIN accounts a ON a.account_id = e.account_id AND event_ts IS NOT NULL
    LEFT JOIN codes ON code_set = 'ACCOUNT_TYPE' AND code_value = account_type_code
)
SELECT grouping(year, month, prefecture_code, account_type_name)::INTEGER AS grouping_mask,
    year, month, prefecture_code, account_type_name,
    count(*) FILTER (process_name = 'account_open') AS account_open_count,
    count(*) FILTER (process_name = 'deposit') AS deposit_count,
    coalesce(sum(amount) FILTER (process_name = 'deposit'), 0) AS deposit_amount,
    count(*) FILTER (process_name = 'withdrawal') AS withdrawal_count,
    coalesce(sum(amount) FILTER (process_name = 'withdrawal'), 0) AS withdrawal_amount,
    count(*) FILTER (process_name = 'transfer') AS transfer_count,
    coalesce(sum(amount) FILTER (process_name = 'transfer'), 0) AS transfer_amount,
    count(*) FILTER (process_name = 'balance_view') AS balance_view_count
FROM described
GROUP BY ROLLUP (year, month, prefecture_code, account_type_name)
