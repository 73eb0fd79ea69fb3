WITH intervals AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY table_name, member_id ORDER BY valid_from)
        AS next_from
    FROM (
        SELECT 'src_core_customer_address_hist', customer_id, valid_from, valid_to, is_current
        FROM addresses
        UNION ALL
        SELECT 'src_core_account_status_hist', account_id, valid_from, valid_to, is_current
        FROM statuses
    ) AS histories(table_name, member_id, valid_from, valid_to, is_current)
)
SELECT table_name, member_id, count(*) AS interval_count,
    count(*) FILTER (valid_to < next_from) AS gap_count,
    count(*) FILTER (coalesce(valid_to, 'infinity') > next_from) AS overlap_count,
    count(*) FILTER (valid_to <= valid_from) AS empty_count,
    count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (is_current IS NULL OR is_current = (valid_to IS NOT NULL)) AS flag_errors
FROM intervals
GROUP BY table_name, member_id
HAVING current_count != 1 OR greatest(gap_count, overlap_count, empty_count, flag_errors) > 0
