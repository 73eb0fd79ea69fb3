SELECT account_id, opened_at, account_type_code, kind.code_name AS account_type_name, currency_code,
    currency.code_name AS currency_name, s.status_code, state.code_name AS status_name,
    TIMESTAMPTZ '2024-03-01' AS valid_from
FROM accounts
LEFT JOIN last_statuses s USING (account_id)
LEFT JOIN codes kind ON kind.code_set = 'ACCOUNT_TYPE' AND kind.code_value = account_type_code
LEFT JOIN codes currency ON currency.code_set = 'CURRENCY' AND currency.code_value = currency_code
LEFT JOIN codes state ON state.code_set = 'ACCOUNT_STATUS' AND state.code_value = s.status_code
