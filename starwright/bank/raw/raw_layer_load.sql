SELECT table_name, stored_by::DATE AS partition_day, count(*) AS row_count,
    count(DISTINCT id) AS id_count, max(_ingested_at) AS last_ingested_at
FROM (
    SELECT 'src_core_customer', customer_id, _ingested_at, _ingested_at FROM src_core_customer
    UNION ALL
    SELECT 'src_core_customer_address_hist', customer_id, valid_from, _ingested_at FROM address_rows
    UNION ALL
    SELECT 'src_core_account', account_id, opened_at, _ingested_at FROM src_core_account
    UNION ALL
    SELECT 'src_core_account_status_hist', account_id, valid_from, _ingested_at FROM status_rows
    UNION ALL
    SELECT 'src_core_transaction', txn_id, event_ts, _ingested_at FROM src_core_transaction
    UNION ALL
    SELECT 'src_atm_transaction', atm_txn_id, atm_txn_ts, _ingested_at FROM src_atm_transaction
    UNION ALL
    SELECT 'src_transfer_order', transfer_id, initiated_ts, _ingested_at FROM src_transfer_order
    UNION ALL
    SELECT 'src_app_event', event_id, event_ts, _ingested_at FROM src_app_event
    UNION ALL
    SELECT 'src_kyc_verification', verification_id, created_at, _ingested_at
    FROM src_kyc_verification
    UNION ALL
    SELECT 'src_atm_location', atm_location_id, NULL, _ingested_at FROM src_atm_location
    UNION ALL
    SELECT 'src_ref_channel', channel_code, NULL, _ingested_at FROM src_ref_channel
    UNION ALL
    SELECT 'src_ref_code', code_set, NULL, _ingested_at FROM src_ref_code
) AS delivered(table_name, id, stored_by, _ingested_at)
GROUP BY ALL
