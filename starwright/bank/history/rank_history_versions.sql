SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY ends_at DESC, valid_from DESC, age)
        AS version_rank,
    valid_from, valid_to, is_current, city_name, prefecture_code, _ingested_at
FROM address_rows
