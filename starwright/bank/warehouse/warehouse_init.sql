SELECT unnest(['dim_customer', 'dim_account', 'dim_atm_location']) AS table_name,
    1::BIGINT AS row_count, 0::BIGINT AS unknown_sk, 'UNKNOWN' AS unknown_id,
    TIMESTAMPTZ '1900-01-01' AS unknown_from
UNION ALL SELECT 'dim_channel', 1 + count(*), 0, 'UNK', NULL FROM channels
UNION ALL SELECT 'dim_date', 0, NULL, NULL, NULL
UNION ALL SELECT fact_name, 0, NULL, NULL, NULL FROM processes
