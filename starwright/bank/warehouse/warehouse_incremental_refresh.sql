SELECT l.load_no, fact_name AS table_name, count(event_id) AS row_count,
    NULL::BIGINT AS closed_rows,
    count(event_id) FILTER (0 IN (customer_sk, account_sk, channel_sk)) AS unknown_rows,
    coalesce(max(event_ts), '1900-01-01') AS high_water_mark,
    if(has_money, coalesce(sum(amount), 0), NULL) AS amount
FROM (SELECT *, unnest([1, 2, 3]) AS load_no FROM processes) l
LEFT JOIN facts_after_load USING (load_no, process_name)
GROUP BY l.load_no, fact_name, has_money
UNION ALL BY NAME (
    SELECT load_no, 'dim_customer' AS table_name, count(customer_id) + 1 AS row_count,
        count(customer_id) FILTER (closed_load <= load_no) AS closed_rows
    FROM loads LEFT JOIN customer_versions ON added_load <= load_no
    GROUP BY load_no
    UNION ALL
    SELECT load_no, 'dim_account', count(account_id) + 1,
        count(account_id) FILTER (closed_load <= load_no)
    FROM loads LEFT JOIN account_versions ON added_load <= load_no
    GROUP BY load_no
    UNION ALL
    SELECT load_no, 'dim_channel', count(channel_code) + 1, NULL
    FROM loads LEFT JOIN channels_seen USING (load_no)
    GROUP BY load_no
    UNION ALL
    SELECT load_no, 'dim_atm_location', count(DISTINCT atm_location_id) + 1, NULL
    FROM loads LEFT JOIN src_atm_location ON _ingested_at < until
    GROUP BY load_no
    UNION ALL
    SELECT load_no, 'dim_date', count(date_sk), NULL
    FROM loads LEFT JOIN calendar_after_load USING (load_no)
    GROUP BY load_no
)
