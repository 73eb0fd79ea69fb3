SELECT
    (('0x' || md5(atm_location_id)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS atm_location_sk,
    atm_location_id, provider_name, prefecture_code, city_name, active_flag,
    TIMESTAMPTZ '2024-03-01' AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current
FROM sites
UNION ALL SELECT 0, 'UNKNOWN', '-', NULL, NULL, false, TIMESTAMPTZ '1900-01-01', NULL, true
