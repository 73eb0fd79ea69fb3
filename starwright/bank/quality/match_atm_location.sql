SELECT txn_id, atm_txn_id, gap_micros, coalesce(s.atm_location_id, 'UNKNOWN') AS atm_location_id,
    prefecture_code
FROM cash_matches m LEFT JOIN sites s ON s.atm_location_id = m.atm_location_id
