WITH
readings AS (
    SELECT load_no, 'customer' AS member, [
        customer_id, legal_name, birth_date::TEXT, gender_code, status_code, address_line,
        city_name, prefecture_code
    ] AS content
    FROM customers_seen LEFT JOIN addresses_seen USING (load_no, customer_id)
    UNION ALL
    SELECT load_no, 'account', [
        account_id, account_type_code, account_type_name, currency_code, currency_name, status_code,
        status_name, opened_at::TEXT
    ]
    FROM account_states
    UNION ALL
    SELECT load_no, 'channel', [
        channel_code, channel_name, channel_type, platform_code, active_flag::TEXT,
        _ingested_at::TEXT
    ]
    FROM loads JOIN src_ref_channel ON _ingested_at < until
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_no, channel_code
        ORDER BY _ingested_at DESC, channel_name DESC, channel_type DESC, platform_code DESC,
            active_flag DESC
    )
    UNION ALL
    SELECT load_no, 'atm_location',
        [atm_location_id, provider_name, prefecture_code, city_name, active_flag::TEXT]
    FROM loads JOIN src_atm_location ON _ingested_at < until
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_no, atm_location_id
        ORDER BY _ingested_at DESC, provider_name DESC, prefecture_code DESC, city_name DESC,
            latitude DESC, longitude DESC, active_flag DESC
    )
),
kinds AS (
    SELECT load_no, unnest(['customer', 'account', 'channel', 'atm_location']) AS member FROM loads
),
views AS (
    SELECT load_no, member, count(content) AS row_count,
        count(content) FILTER (seen_before IS DISTINCT FROM load_no - 1) AS changed_rows
    FROM kinds LEFT JOIN (
        SELECT *, lag(load_no) OVER (PARTITION BY member, content ORDER BY load_no) AS seen_before
        FROM readings
    ) USING (load_no, member)
    GROUP BY ALL
)
SELECT load_no, 'vw_dim_' || member || '_snapshot' AS object_name, row_count, changed_rows
FROM views
UNION ALL
SELECT load_no, 'dim_' || member, row_count + 1, NULL
FROM views WHERE member IN ('channel', 'atm_location')
UNION ALL
SELECT load_no, 'dim_customer', count(customer_id) + 1, NULL
FROM loads LEFT JOIN customer_versions ON added_load <= load_no GROUP BY load_no
UNION ALL
SELECT load_no, 'dim_account', count(account_id) + 1, NULL
FROM loads LEFT JOIN account_versions ON added_load <= load_no GROUP BY load_no
UNION ALL
SELECT load_no, 'dim_date', count(date_sk), NULL
FROM loads LEFT JOIN calendar_after_load USING (load_no) GROUP BY load_no
UNION ALL
SELECT load_no, fact_name, count(event_id), NULL
FROM (SELECT *, unnest([1, 2, 3]) AS load_no FROM processes)
LEFT JOIN facts_after_load USING (load_no, process_name)
GROUP BY load_no, fact_name
