WITH members AS (
    SELECT (('0x' || md5(customer_id)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS member_sk,
        customer_id, min(load_no) AS added_load
    FROM src_core_customer JOIN loads ON _ingested_at < until
    GROUP BY customer_id
)
SELECT txn_id AS event_id, coalesce(member_sk, 0) AS customer_sk,
    coalesce(m.customer_id, 'UNKNOWN') AS customer_id, amount, load_no AS stored_load,
    if(added_load IS NULL, NULL, greatest(load_no, added_load)) AS resolved_load,
    (added_load > load_no) IS true AS was_rekeyed
FROM ledger l
JOIN loads ON since <= _ingested_at AND _ingested_at < until
LEFT JOIN members m ON m.customer_id = l.customer_id
