WITH
states AS (
    SELECT load_no, c.load_time, customer_id, legal_name AS name, birth_date, gender_code,
        status_code, address_line, city_name, prefecture_code,
        EXISTS (
            FROM src_core_deletion d
            WHERE entity_type = 'CUSTOMER' AND entity_id = c.customer_id
                AND d._ingested_at >= c._ingested_at AND d._ingested_at < c.until
        ) AS is_deleted
    FROM customers_seen c LEFT JOIN addresses_seen USING (load_no, customer_id)
),
changes AS (
    SELECT *, if(is_deleted, NULL, [
        name, birth_date::TEXT, gender_code, status_code, address_line, city_name, prefecture_code
    ]) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY load_no)
),
versions AS (
    SELECT * EXCLUDE (load_no, load_time, is_deleted, state),
        if(row_number() OVER member = 1, TIMESTAMPTZ '1900-01-01', load_time) AS valid_from,
        lead(load_time) OVER member AS valid_to, valid_to IS NULL AS is_current,
        lead(is_deleted, 1, false) OVER member AS ended_by_deletion
    FROM changes
    WINDOW member AS (PARTITION BY customer_id ORDER BY load_no)
    QUALIFY NOT is_deleted
)
SELECT
    (('0x' || md5(customer_id || '|' || epoch_us(valid_from))[:16])::UBIGINT
        & 9223372036854775807)::BIGINT AS customer_sk, *
FROM versions
UNION ALL BY NAME
SELECT 0 AS customer_sk, 'UNKNOWN' AS customer_id, TIMESTAMPTZ '1900-01-01' AS valid_from,
    true AS is_current, false AS ended_by_deletion
