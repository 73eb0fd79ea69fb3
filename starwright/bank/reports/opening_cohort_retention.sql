WITH cohorts AS (
    SELECT account_id, date_trunc('month', opened_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM accounts
)
SELECT cohort_month, date_trunc('month', event_ts)::DATE AS activity_month,
    date_diff('month', cohort_month, activity_month)::INTEGER AS months_since, cohort_size,
    count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_size AS retention
FROM cohorts JOIN ledger USING (account_id)
WHERE txn_type_code IN ('DEPOSIT', 'WITHDRAWAL') AND event_ts >= cohort_month
GROUP BY cohort_month, activity_month, cohort_size
