SELECT txn_id, _ingested_at, line_no, measure_name, measure_value, abs(measure_value) AS magnitude,
    round(measure_value, 2)::DECIMAL(38, 2) AS rounded_value,
    (measure_value - (measure_value % 1000 + 1000) % 1000)::DECIMAL(38, 0) AS band_start,
    measure_value::DOUBLE / nullif(amount, 0)::DOUBLE AS share
FROM (
    SELECT *, unnest([0, 1, 2]) AS line_no, unnest(['amount', 'fee', 'net']) AS measure_name,
        unnest([amount, fee_amount, amount - fee_amount]) AS measure_value
    FROM src_core_transaction
)
