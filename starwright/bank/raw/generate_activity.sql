SELECT table_name, per_account * (SELECT count(*) FROM accounts) AS row_count,
    per_account * (SELECT count(*) FROM accounts) AS key_count
FROM (
    VALUES ('src_core_transaction', 40), ('src_atm_transaction', 12), ('src_transfer_order', 10),
        ('src_app_event', 30)
) AS sizes(table_name, per_account)
