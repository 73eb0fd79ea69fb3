SELECT event_ts::DATE AS date_sk, coalesce(c.channel_code, 'UNK') AS channel_code,
    count(*) FILTER (process_name = 'account_open') AS open_count,
    count(*) FILTER (process_name = 'deposit') AS deposit_count,
    count(*) FILTER (process_name = 'withdrawal') AS withdrawal_count,
    count(*) FILTER (process_name = 'transfer') AS transfer_count,
    count(*) FILTER (process_name = 'balance_view') AS view_count,
    coalesce(sum(amount) FILTER (process_name = 'deposit'), 0) AS deposit_amount,
    coalesce(sum(amount) FILTER (process_name = 'withdrawal'), 0) AS withdrawal_amount,
    coalesce(sum(amount) FILTER (process_name = 'transfer'), 0) AS transfer_amount
FROM business_events e LEFT JOIN channels c ON c.channel_code = e.channel_code
GROUP BY ALL
