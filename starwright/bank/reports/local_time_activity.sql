SELECT clock::DATE AS local_date, hour(clock)::INTEGER AS local_hour, txn_type_code,
    dayofweek(clock) AS weekday, count(*) AS event_count,
    count(*) FILTER (clock::DATE != event_ts::DATE) AS shifted_count,
    coalesce(sum(amount), 0) AS amount
FROM (SELECT *, event_ts AT TIME ZONE 'Asia/Tokyo' AS clock FROM ledger)
WHERE txn_type_code IN ('DEPOSIT', 'WITHDRAWAL') AND event_ts IS NOT NULL
GROUP BY ALL
