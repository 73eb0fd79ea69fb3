SELECT grouping(month_start, process_name, account_type_code)::INTEGER AS grouping_mask,
    month_start, process_name, account_type_code, count(*) AS event_count,
    count(DISTINCT account_id) FILTER (fee > 0) AS paying_accounts,
    coalesce(sum(fee), 0) AS fee_amount
FROM (
    SELECT date_trunc('month', event_ts)::DATE AS month_start, process_name, account_type_code,
        account_id, fee_amount AS fee
    FROM business_events LEFT JOIN accounts USING (account_id)
    WHERE process_name IN ('deposit', 'withdrawal', 'transfer')
)
GROUP BY CUBE (month_start, process_name, account_type_code)
