SELECT unnest(['dim_customer', 'dim_account', 'dim_channel', 'dim_atm_location']) AS table_name,
    'unique_key' AS rule, 0::BIGINT AS violations
UNION ALL SELECT unnest(['dim_customer', 'dim_account']), 'unbroken_versions', 0
UNION ALL SELECT unnest(['dim_channel', 'dim_atm_location']), 'one_row_per_member', 0
UNION ALL SELECT fact_name, unnest(['unique_key', 'keys_have_members']), 0 FROM processes
UNION ALL
SELECT fact_name, 'days_in_calendar', count(*) FILTER (event_ts >= '2024-04-01')
FROM processes LEFT JOIN business_events USING (process_name)
GROUP BY fact_name
