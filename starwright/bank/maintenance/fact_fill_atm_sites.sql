SELECT 'fact_' || lower(txn_type_code) AS fact_name,
    coalesce(s.atm_location_id, 'UNKNOWN') AS atm_location_id, count(*) AS event_count,
    coalesce(sum(amount), 0) AS amount
FROM ledger
LEFT JOIN cash_matches m USING (txn_id)
LEFT JOIN sites s ON s.atm_location_id = m.atm_location_id
WHERE txn_type_code IN ('DEPOSIT', 'WITHDRAWAL')
GROUP BY ALL
