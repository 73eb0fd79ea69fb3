SELECT transfer_id, _ingested_at, substr(debit_account_id, 3) AS account_digits,
    '****-' || right(dest_account_id, 4) AS masked_dest,
    repeat('0', 12 - length(dest_account_id)) || dest_account_id AS padded_dest,
    dest_bank_code || '-' || dest_branch_code AS route_code,
    transfer_id || '|' || strftime(initiated_ts::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS key_text,
    (('0x' || md5(key_text)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS fingerprint
FROM src_transfer_order
