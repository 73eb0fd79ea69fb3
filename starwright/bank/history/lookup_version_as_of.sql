WITH located AS (
    SELECT txn_id, event_ts, account_id, valid_from AS address_from, prefecture_code
    FROM ledger l
    LEFT JOIN addresses a ON a.customer_id = l.customer_id
        AND valid_from <= event_ts AND event_ts < coalesce(valid_to, 'infinity')
    QUALIFY 1 = row_number() OVER (PARTITION BY txn_id ORDER BY valid_from DESC)
)
SELECT txn_id, event_ts, address_from, prefecture_code, valid_from AS status_from, status_code
FROM located l
LEFT JOIN statuses s ON s.account_id = l.account_id
    AND valid_from <= event_ts AND event_ts < coalesce(valid_to, 'infinity')
QUALIFY 1 = row_number() OVER (PARTITION BY txn_id ORDER BY valid_from DESC)
