WITH members(dim_name, member) AS (
    SELECT 'dim_customer', customer_id FROM customers
    UNION ALL SELECT 'dim_account', account_id FROM accounts
    UNION ALL SELECT 'dim_channel', channel_code FROM channels
),
named AS (
    SELECT fact_name, event_id, unnest(['dim_customer', 'dim_account', 'dim_channel']) AS dim_name,
        unnest([customer_id, account_id, channel_code]) AS named_key
    FROM processes LEFT JOIN business_events USING (process_name)
)
SELECT fact_name, n.dim_name, count(event_id) AS row_count, count(member) AS resolved_rows,
    count(event_id) - count(named_key) AS missing_rows,
    count(named_key) - count(member) AS orphan_rows,
    count(DISTINCT named_key) - count(DISTINCT member) AS orphan_keys,
    (SELECT count(*) FROM members WHERE dim_name = n.dim_name) - count(DISTINCT member)
        AS unused_members
FROM named n LEFT JOIN members m ON m.dim_name = n.dim_name AND member = named_key
GROUP BY fact_name, n.dim_name
