SELECT initiated_ts::DATE AS date_sk, status_code, count(*) AS transfer_count,
    coalesce(sum(amount), 0) AS amount
FROM transfers
GROUP BY ALL
