SELECT load_time AS as_of_ts, customer_id, valid_from, valid_to, address_line, city_name,
    prefecture_code, count(*) OVER (PARTITION BY load_time, customer_id) AS valid_count
FROM addresses
JOIN loads ON valid_from <= load_time AND (valid_to IS NULL OR load_time < valid_to)
