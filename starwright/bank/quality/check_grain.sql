WITH delivered(table_name, key_text, valid_from, _ingested_at, content) AS (
    SELECT 'src_core_customer_address_hist', customer_id, valid_from, _ingested_at,
        json_array(*COLUMNS('^[^_]'))
    FROM src_core_customer_address_hist
    UNION ALL
    SELECT 'src_core_account_status_hist', account_id, valid_from, _ingested_at,
        json_array(*COLUMNS('^[^_]'))
    FROM src_core_account_status_hist
    UNION ALL
    SELECT 'src_ref_code', code_set || ':' || code_value, NULL, _ingested_at,
        json_array(*COLUMNS('^[^_]'))
    FROM src_ref_code
    UNION ALL
    SELECT 'src_core_customer', customer_id, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_core_customer
    UNION ALL
    SELECT 'src_core_account', account_id, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_core_account
    UNION ALL
    SELECT 'src_core_transaction', txn_id, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_core_transaction
    UNION ALL
    SELECT 'src_atm_transaction', atm_txn_id, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_atm_transaction
    UNION ALL
    SELECT 'src_transfer_order', transfer_id, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_transfer_order
    UNION ALL
    SELECT 'src_app_event', event_id, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_app_event
    UNION ALL
    SELECT 'src_kyc_verification', verification_id, NULL, _ingested_at,
        json_array(*COLUMNS('^[^_]'))
    FROM src_kyc_verification
    UNION ALL
    SELECT 'src_atm_location', atm_location_id, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_atm_location
    UNION ALL
    SELECT 'src_ref_channel', channel_code, NULL, _ingested_at, json_array(*COLUMNS('^[^_]'))
    FROM src_ref_channel
)
SELECT table_name, key_text, valid_from, count(*) AS row_count,
    count(DISTINCT _ingested_at) AS delivery_count, count(DISTINCT content) AS variant_count
FROM delivered
GROUP BY table_name, key_text, valid_from
HAVING count(*) > 1 OR key_text IS NULL
