WITH changes AS (
    SELECT customer_id, prefecture_code, city_name, valid_from,
        [prefecture_code] IS NOT DISTINCT FROM lag([prefecture_code]) OVER member AS is_split
    FROM addresses
    WINDOW member AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY [prefecture_code, city_name]
        IS DISTINCT FROM lag([prefecture_code, city_name]) OVER member
),
versions AS (
    SELECT
        (('0x' || md5(customer_id || '|' || epoch_us(valid_from))[:16])::UBIGINT
            & 9223372036854775807)::BIGINT AS customer_sk,
        * EXCLUDE (is_split), lead(valid_from) OVER member AS valid_to,
        max(if(is_split, NULL, valid_from)) OVER member AS old_from, is_split
    FROM changes
    WINDOW member AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT v.*, count(txn_id) AS event_count
FROM versions v
LEFT JOIN ledger l ON l.customer_id = v.customer_id
    AND valid_from <= event_ts AND event_ts < coalesce(valid_to, 'infinity')
GROUP BY ALL
