WITH earlier AS (
    FROM customer_rows WHERE _ingested_at < '2024-02-01'
    QUALIFY age = min(age) OVER (PARTITION BY customer_id)
),
compared AS (
    SELECT customer_id,
        concat_ws(
            ',',
            if(o.legal_name IS DISTINCT FROM n.legal_name, 'legal_name', NULL),
            if(o.birth_date IS DISTINCT FROM n.birth_date, 'birth_date', NULL),
            if(o.gender_code IS DISTINCT FROM n.gender_code, 'gender_code', NULL),
            if(o.status_code IS DISTINCT FROM n.status_code, 'status_code', NULL)
        ) AS names,
        o.legal_name != n.legal_name OR o.birth_date != n.birth_date
            OR o.gender_code != n.gender_code OR o.status_code != n.status_code AS values_differ
    FROM earlier o JOIN customers n USING (customer_id)
)
SELECT customer_id,
    CASE WHEN names IS NULL THEN 'new' WHEN names = '' THEN 'same' ELSE 'changed' END
        AS change_type,
    coalesce(names, '') AS changed_columns,
    change_type = 'changed' AND values_differ IS NOT true AS null_change_only
FROM customers LEFT JOIN compared USING (customer_id)
