WITH cash AS (
    SELECT prefecture_code, city_name, coalesce(s.atm_location_id, 'UNKNOWN') AS atm_location_id,
        atm_txn_type_code = 'CASH_DEPOSIT' AS is_deposit, amount
    FROM atm a LEFT JOIN sites s ON s.atm_location_id = a.atm_location_id
    WHERE atm_txn_type_code IN ('CASH_DEPOSIT', 'CASH_WITHDRAWAL')
),
levels AS (
    SELECT
        CASE grouping(prefecture_code, city_name, atm_location_id)
            WHEN 0 THEN 'site' WHEN 1 THEN 'city' WHEN 3 THEN 'prefecture' ELSE 'total'
        END AS rollup_level,
        prefecture_code, city_name, atm_location_id, count(*) AS txn_count,
        coalesce(sum(amount) FILTER (is_deposit), 0) AS cash_in,
        coalesce(sum(amount) FILTER (NOT is_deposit), 0) AS cash_out
    FROM cash
    GROUP BY ROLLUP (prefecture_code, city_name, atm_location_id)
)
SELECT rollup_level, prefecture_code, code_name AS prefecture_name, city_name, atm_location_id,
    txn_count, cash_in, cash_out
FROM levels LEFT JOIN codes ON code_set = 'PREFECTURE' AND code_value = prefecture_code
