SELECT account_id, event_ts::DATE AS date_sk, count(*) AS posting_count, sum(net) AS net_flow,
    sum(sum(net)) OVER (PARTITION BY account_id ORDER BY date_sk) AS closing_balance
FROM postings
WHERE event_ts IS NOT NULL
GROUP BY account_id, date_sk
