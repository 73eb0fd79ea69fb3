SELECT * EXCLUDE (added_load, closed_load), valid_to IS NULL AS is_current FROM account_versions
UNION ALL BY NAME
SELECT 0 AS account_sk, 'UNKNOWN' AS account_id, TIMESTAMPTZ '1900-01-01' AS valid_from,
    true AS is_current
