SELECT fact_name, event_id, event_ts, event_ts::DATE AS date_sk, event_code, amount,
    coalesce(c.customer_id, 'UNKNOWN') AS customer_id,
    coalesce(c.valid_from, '1900-01-01') AS customer_from,
    if(at_machine, coalesce(a.account_id, 'UNKNOWN'), NULL) AS account_id,
    if(at_machine, coalesce(a.valid_from, '1900-01-01'), NULL) AS account_from,
    if(at_machine, coalesce(s.atm_location_id, 'UNKNOWN'), NULL) AS atm_location_id
FROM (
    SELECT 'fact_atm_transaction' AS fact_name, atm_txn_id AS event_id, atm_txn_ts AS event_ts,
        atm_txn_type_code AS event_code, customer_id, amount, account_id, atm_location_id,
        true AS at_machine
    FROM atm
    UNION ALL
    SELECT 'fact_kyc_verification', verification_id, created_at, status_code, customer_id, NULL,
        NULL, NULL, false
    FROM verifications
) e
LEFT JOIN customer_versions c ON c.customer_id = e.customer_id
    AND c.valid_from <= event_ts AND event_ts < coalesce(c.valid_to, 'infinity')
LEFT JOIN account_versions a ON a.account_id = e.account_id
    AND a.valid_from <= event_ts AND event_ts < coalesce(a.valid_to, 'infinity')
LEFT JOIN sites s ON s.atm_location_id = e.atm_location_id
