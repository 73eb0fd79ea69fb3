WITH checks AS (
    SELECT customer_id, count(*) AS tries,
        min(created_at) FILTER (status_code = 'PASSED') AS verified_ts
    FROM verifications
    GROUP BY customer_id
),
firsts AS (
    SELECT customer_id, min(event_ts) FILTER (process_name = 'account_open') AS opened_ts,
        min(event_ts) FILTER (process_name = 'deposit') AS first_deposit_ts,
        min(event_ts) FILTER (process_name = 'transfer') AS first_transfer_ts
    FROM business_events
    GROUP BY customer_id
)
SELECT customer_id, created_at AS joined_ts, coalesce(tries, 0) AS verification_count, verified_ts,
    opened_ts, first_deposit_ts, first_transfer_ts,
    CASE
        WHEN verified_ts IS NULL THEN 0
        WHEN opened_ts IS NULL THEN 1
        WHEN first_deposit_ts IS NULL THEN 2
        WHEN first_transfer_ts IS NULL THEN 3
        ELSE 4
    END AS stages_reached,
    (epoch_us(first_deposit_ts) - epoch_us(created_at)) / 3600e6 AS hours_to_deposit
FROM customers LEFT JOIN checks USING (customer_id) LEFT JOIN firsts USING (customer_id)
