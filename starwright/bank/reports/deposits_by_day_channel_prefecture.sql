SELECT event_ts::DATE AS date_sk, coalesce(c.channel_code, 'UNK') AS channel_code, prefecture_code,
    count(*) AS deposit_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(fee_amount), 0) AS fee_amount
FROM placed_events e LEFT JOIN channels c ON c.channel_code = e.channel_code
WHERE process_name = 'deposit'
GROUP BY ALL
