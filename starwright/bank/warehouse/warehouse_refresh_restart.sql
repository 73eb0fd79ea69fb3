SELECT fact_name, date_sk, count(*) AS row_count,
    count(DISTINCT nullif(customer_sk, 0)) AS customer_versions,
    count(DISTINCT nullif(account_sk, 0)) AS account_versions,
    0::BIGINT AS orphan_rows, if(has_money, coalesce(sum(amount), 0), NULL) AS amount
FROM stored_facts JOIN processes USING (process_name)
GROUP BY fact_name, date_sk, has_money
