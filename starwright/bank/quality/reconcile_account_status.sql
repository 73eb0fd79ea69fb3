SELECT account_id,
    CASE
        WHEN h.account_id IS NULL THEN 'master_only'
        WHEN m.account_id IS NULL THEN 'history_only'
        WHEN m.status_code IS DISTINCT FROM h.status_code THEN 'differ'
        ELSE 'agree'
    END AS match_type,
    m.status_code AS master_status, h.status_code AS history_status, h.valid_from AS history_from
FROM accounts m FULL JOIN last_statuses h USING (account_id)
