WITH RECURSIVE traits AS (
    SELECT customer_id, 'address' AS kind, address_line AS trait FROM address_rows
    UNION SELECT customer_id, 'device', device_id FROM app_rows
),
linking AS (
    FROM traits SEMI JOIN customers USING (customer_id)
    WHERE trait != ''
    QUALIFY count(*) OVER (PARTITION BY kind, trait) <= 10
),
reached(customer_id, relative) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN linking a ON a.customer_id = r.relative JOIN linking b USING (kind, trait)
)
SELECT customer_id, min(relative) AS household_id, count(*) AS household_size
FROM reached
GROUP BY customer_id
