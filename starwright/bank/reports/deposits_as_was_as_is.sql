WITH deposits AS (
    SELECT l.*, c.segment_code AS segment_then
    FROM ledger l
    LEFT JOIN customer_rows c ON c.customer_id = l.customer_id AND c.updated_at <= l.event_ts
    WHERE txn_type_code = 'DEPOSIT'
    QUALIFY 1 = row_number() OVER (PARTITION BY txn_id ORDER BY c.updated_at DESC, c.age)
)
SELECT date_trunc('month', event_ts)::DATE AS month_start, segment_then,
    segment_code AS segment_now, count(*) AS deposit_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(amount), 0) AS amount
FROM deposits LEFT JOIN customers USING (customer_id)
GROUP BY ALL
