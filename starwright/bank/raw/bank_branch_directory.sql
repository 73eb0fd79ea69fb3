SELECT bank_code, bank_name, branch_code, branch_name
FROM (SELECT code_value AS bank_code, code_name AS bank_name FROM codes WHERE code_set = 'BANK')
FULL JOIN (
    SELECT split_part(code_value, '-', 1) AS bank_code,
        split_part(code_value, '-', -1) AS branch_code, code_name AS branch_name
    FROM codes
    WHERE code_set = 'BRANCH'
) USING (bank_code)
