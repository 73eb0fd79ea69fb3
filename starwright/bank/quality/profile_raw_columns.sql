WITH cells AS (
    SELECT 'src_core_transaction' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_core_transaction)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'src_atm_transaction', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_atm_transaction)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'src_transfer_order', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_transfer_order)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'src_app_event', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_app_event)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'src_core_transaction' AS table_name, * FROM (DESCRIBE src_core_transaction)
    UNION ALL SELECT 'src_atm_transaction', * FROM (DESCRIBE src_atm_transaction)
    UNION ALL SELECT 'src_transfer_order', * FROM (DESCRIBE src_transfer_order)
    UNION ALL SELECT 'src_app_event', * FROM (DESCRIBE src_app_event)
),
measured AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS holders,
        regexp_matches(cell, '^[ \x{3000}]|[ \x{3000}]$') AS is_padded
    FROM cells
)
SELECT table_name, column_name, count(holders) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, coalesce(max(holders), 0) AS top_count,
    if(column_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_count,
    if(column_type = 'VARCHAR', count(*) FILTER (is_padded), NULL) AS padded_count,
    if(column_type = 'VARCHAR', max(length(cell)), NULL) AS max_length
FROM declared LEFT JOIN measured USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
