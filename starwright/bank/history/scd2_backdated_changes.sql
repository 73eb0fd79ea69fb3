WITH seen AS (
    FROM loads JOIN address_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, customer_id, valid_from)
),
changes AS (
    SELECT load_no, customer_id, city_name, prefecture_code, valid_from
    FROM seen
    QUALIFY [city_name, prefecture_code] IS DISTINCT FROM lag([city_name, prefecture_code])
        OVER (PARTITION BY load_no, customer_id ORDER BY valid_from)
),
versions AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY load_no, customer_id ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT customer_id, city_name, prefecture_code, valid_from, valid_to,
    valid_to IS NULL AS is_current,
    CASE WHEN count(*) = 3 THEN 1 WHEN bool_or(load_no = 2) THEN 2 ELSE 3 END AS changed_batch
FROM versions
GROUP BY customer_id, city_name, prefecture_code, valid_from, valid_to
HAVING max(load_no) = 3
