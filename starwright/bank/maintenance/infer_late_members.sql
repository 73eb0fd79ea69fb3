WITH sightings AS (
    SELECT account_id, min(load_no) AS added_load, min(load_no) FILTER (is_master) AS filled_load
    FROM (
        SELECT account_id, _ingested_at, true AS is_master FROM src_core_account
        UNION ALL SELECT account_id, _ingested_at, false FROM src_core_transaction
    )
    JOIN loads ON _ingested_at < until
    GROUP BY account_id
)
SELECT (('0x' || md5(account_id)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS account_sk,
    account_id, customer_id, account_type_code, added_load, filled_load,
    filled_load IS NULL AS is_inferred, added_load IS DISTINCT FROM filled_load AS was_inferred
FROM sightings LEFT JOIN accounts USING (account_id)
