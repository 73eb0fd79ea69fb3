WITH
versions AS (
    SELECT 'dim_customer' AS dim_name, customer_id AS member_id, status_code, valid_from, valid_to,
        added_load
    FROM customer_versions
    UNION ALL
    SELECT 'dim_account', account_id, status_code, valid_from, valid_to, added_load
    FROM account_versions
    UNION ALL
    SELECT unnest(['dim_customer', 'dim_account']), 'UNKNOWN', NULL,
        TIMESTAMPTZ '1900-01-01', NULL, 0
),
first_named AS (
    SELECT dim_name, member_id, TIMESTAMPTZ '1900-01-01' AS valid_from,
        min(written_load) AS named_load
    FROM (
        SELECT unnest(['dim_customer', 'dim_account']) AS dim_name,
            unnest([named_customer, named_account]) AS member_id, written_load
        FROM written_with_keys
    )
    WHERE member_id IS NOT NULL
    GROUP BY ALL
),
-- A timed event that found no version when it was written has the placeholder.
usage AS (
    SELECT dim_name,
        if(event_ts >= '1900-01-01', coalesce(named, 'UNKNOWN'), 'UNKNOWN') AS member_id,
        valid_from, count(*) AS fact_rows
    FROM (
        SELECT unnest(['dim_customer', 'dim_account']) AS dim_name, event_ts,
            unnest([named_customer, named_account]) AS named,
            unnest([customer_from, account_from]) AS valid_from
        FROM stored_facts
    )
    GROUP BY ALL
)
SELECT dim_name, member_id, status_code, valid_from, valid_to,
    if(named_load < coalesce(added_load, 4), named_load, NULL) AS inferred_load,
    if(inferred_load IS NULL, NULL, added_load) AS filled_load, coalesce(fact_rows, 0) AS fact_rows
FROM versions
FULL JOIN first_named USING (dim_name, member_id, valid_from)
LEFT JOIN usage USING (dim_name, member_id, valid_from)
