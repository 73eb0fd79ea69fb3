SELECT dest_bank_code, dest_branch_code, bank.code_name AS bank_name,
    branch.code_name AS branch_name, count(*) AS transfer_count,
    count(*) FILTER (status_code = 'FAILED') AS failed_count,
    count(DISTINCT debit_account_id) AS payer_count, coalesce(sum(amount), 0) AS amount
FROM transfers
LEFT JOIN codes bank ON bank.code_set = 'BANK' AND bank.code_value = dest_bank_code
LEFT JOIN codes branch
    ON branch.code_set = 'BRANCH' AND branch.code_value = dest_bank_code || '-' || dest_branch_code
GROUP BY ALL
