SELECT DISTINCT account_id, valid_from,
    (('0x' || md5(account_id)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS member_sk,
    (('0x' || md5(account_id || '|' || epoch_us(valid_from))[:16])::UBIGINT
        & 9223372036854775807)::BIGINT AS version_sk
FROM src_core_account_status_hist
