SELECT customer_id, legal_name AS name, birth_date, gender_code, status_code, address_line,
    city_name, prefecture_code, TIMESTAMPTZ '2024-03-01' AS valid_from
FROM customers LEFT JOIN last_addresses USING (customer_id)
