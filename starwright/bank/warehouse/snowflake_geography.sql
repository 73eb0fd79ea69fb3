WITH
latest_codes AS (
    FROM src_ref_code
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code_set, code_value
        ORDER BY _ingested_at DESC, code_name DESC, parent_code DESC
    )
),
members AS (
    SELECT 'dim_customer' AS dim_name, customer_id AS member_id, city_name, prefecture_code
    FROM customers LEFT JOIN last_addresses USING (customer_id)
    UNION ALL
    SELECT 'dim_atm_location', atm_location_id, city_name, prefecture_code FROM sites
)
SELECT dim_name, member_id,
    coalesce((
        ('0x' || md5(coalesce('CITY|' || c.code_value, p.code_value))[:16])::UBIGINT
            & 9223372036854775807
    )::BIGINT, 0) AS city_sk,
    coalesce(c.code_value, 'UNKNOWN') AS city_code, c.code_name AS city_name,
    coalesce(p.code_value, 'UNKNOWN') AS prefecture_code, p.code_name AS prefecture_name
FROM members m
LEFT JOIN latest_codes p ON p.code_set = 'PREFECTURE' AND p.code_value = m.prefecture_code
LEFT JOIN latest_codes c
    ON c.code_set = 'CITY' AND c.parent_code = p.code_value AND c.code_name = m.city_name
QUALIFY 1 = row_number() OVER (PARTITION BY dim_name, member_id ORDER BY c.code_value)
