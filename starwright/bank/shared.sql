-- Every delivered row with its age: the lower, the more recent. Descending order puts nulls last.
customer_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, legal_name DESC, birth_date DESC, gender_code DESC,
            segment_code DESC, status_code DESC, created_at DESC, updated_at DESC
    ) AS age
    FROM src_core_customer
),
address_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, address_line DESC, city_name DESC, prefecture_code DESC,
            postal_code DESC, country_code DESC, valid_from DESC, valid_to DESC, is_current DESC
    ) AS age, coalesce(valid_to, TIMESTAMPTZ '9999-12-31') AS ends_at
    FROM src_core_customer_address_hist
),
account_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, customer_id DESC, account_type_code DESC, currency_code DESC,
            opened_at DESC, closed_at DESC, status_code DESC
    ) AS age
    FROM src_core_account
),
status_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, status_code DESC, valid_from DESC, valid_to DESC,
            is_current DESC
    ) AS age, coalesce(valid_to, TIMESTAMPTZ '9999-12-31') AS ends_at
    FROM src_core_account_status_hist
),
ledger_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, account_id DESC, customer_id DESC, txn_type_code DESC,
            amount DESC, fee_amount DESC, currency_code DESC, channel_code DESC,
            counterparty_bank_code DESC, counterparty_account DESC, event_ts DESC, posted_ts DESC
    ) AS age
    FROM src_core_transaction
),
atm_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, account_id DESC, customer_id DESC, partner_code DESC,
            atm_terminal_id DESC, atm_location_id DESC, atm_txn_type_code DESC, amount DESC,
            fee_amount DESC, currency_code DESC, atm_txn_ts DESC
    ) AS age
    FROM src_atm_transaction
),
transfer_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, debit_account_id DESC, customer_id DESC, amount DESC,
            fee_amount DESC, currency_code DESC, dest_bank_code DESC, dest_branch_code DESC,
            dest_account_id DESC, dest_account_name DESC, channel_code DESC, initiated_ts DESC,
            settled_ts DESC, status_code DESC
    ) AS age
    FROM src_transfer_order
),
app_rows AS (
    SELECT *, row_number() OVER (
        ORDER BY _ingested_at DESC, customer_id DESC, account_id DESC, event_name DESC,
            event_ts DESC, channel_code DESC, platform_code DESC, app_version DESC, device_id DESC,
            session_id DESC, screen_name DESC
    ) AS age
    FROM src_app_event
),

-- The latest row of each key.
customers AS (FROM customer_rows QUALIFY age = min(age) OVER (PARTITION BY customer_id)),
accounts AS (FROM account_rows QUALIFY age = min(age) OVER (PARTITION BY account_id)),
addresses AS (FROM address_rows QUALIFY age = min(age) OVER (PARTITION BY customer_id, valid_from)),
statuses AS (FROM status_rows QUALIFY age = min(age) OVER (PARTITION BY account_id, valid_from)),
ledger AS (FROM ledger_rows QUALIFY age = min(age) OVER (PARTITION BY txn_id)),
atm AS (FROM atm_rows QUALIFY age = min(age) OVER (PARTITION BY atm_txn_id)),
transfers AS (FROM transfer_rows QUALIFY age = min(age) OVER (PARTITION BY transfer_id)),
app AS (FROM app_rows QUALIFY age = min(age) OVER (PARTITION BY event_id)),
verifications AS (
    FROM src_kyc_verification
    QUALIFY 1 = row_number() OVER (
        PARTITION BY verification_id
        ORDER BY _ingested_at DESC, customer_id DESC, method_code DESC, selfie_score DESC,
            ocr_score DESC, status_code DESC, created_at DESC
    )
),
sites AS (
    FROM src_atm_location
    QUALIFY 1 = row_number() OVER (
        PARTITION BY atm_location_id
        ORDER BY _ingested_at DESC, provider_name DESC, prefecture_code DESC, city_name DESC,
            latitude DESC, longitude DESC, active_flag DESC
    )
),
channels AS (
    FROM src_ref_channel
    QUALIFY 1 = row_number() OVER (
        PARTITION BY channel_code
        ORDER BY _ingested_at DESC, channel_name DESC, channel_type DESC, platform_code DESC,
            active_flag DESC
    )
),
code_rows AS (
    SELECT *, row_number() OVER (ORDER BY _ingested_at DESC, code_name DESC) AS age
    FROM src_ref_code
),
codes AS (FROM code_rows QUALIFY age = min(age) OVER (PARTITION BY code_set, code_value)),

-- The row that each member's history ends on.
last_addresses AS (
    FROM address_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY ends_at DESC, valid_from DESC, age
    )
),
last_statuses AS (
    FROM status_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id ORDER BY ends_at DESC, valid_from DESC, age
    )
),

-- The rows of the four feeds behind the facts. The process is null for rows that no fact takes.
event_rows AS (
    SELECT 'accounts' AS feed, 'account_open' AS process_name, account_id AS event_id,
        opened_at AS event_ts, customer_id, account_id, 'APP' AS channel_code, _ingested_at, age
    FROM account_rows
    UNION ALL BY NAME
    SELECT 'ledger' AS feed,
        if(txn_type_code IN ('DEPOSIT', 'WITHDRAWAL'), lower(txn_type_code), NULL) AS process_name,
        txn_id AS event_id, event_ts, customer_id, account_id, channel_code, amount, fee_amount,
        _ingested_at, age
    FROM ledger_rows
    UNION ALL BY NAME
    SELECT 'transfers' AS feed, 'transfer' AS process_name, transfer_id AS event_id,
        initiated_ts AS event_ts, customer_id, debit_account_id AS account_id, channel_code, amount,
        fee_amount, dest_bank_code, dest_branch_code, _ingested_at, age
    FROM transfer_rows
    UNION ALL BY NAME
    SELECT 'app' AS feed, if(event_name = 'BALANCE_VIEW', 'balance_view', NULL) AS process_name,
        event_id, event_ts, customer_id, account_id, channel_code, _ingested_at, age
    FROM app_rows
),
business_events AS (
    FROM event_rows
    QUALIFY age = min(age) OVER (PARTITION BY feed, event_id) AND process_name IS NOT NULL
),
processes AS (
    SELECT process_name, 'fact_' || process_name AS fact_name,
        process_name IN ('deposit', 'withdrawal', 'transfer') AS has_money
    FROM unnest(['account_open', 'deposit', 'withdrawal', 'transfer', 'balance_view'])
        AS listed(process_name)
),

-- The same events with the prefecture of the customer's last move before them.
placed_events AS (
    SELECT e.*, a.prefecture_code
    FROM business_events e
    LEFT JOIN addresses a ON a.customer_id = e.customer_id AND a.valid_from <= e.event_ts
    QUALIFY 1 = row_number() OVER (PARTITION BY feed, event_id ORDER BY a.valid_from DESC)
),

postings AS (
    SELECT *,
        if(txn_type_code IN ('DEPOSIT', 'TRANSFER_IN', 'INTEREST'), 1, -1) * coalesce(amount, 0)
            - coalesce(fee_amount, 0) AS net
    FROM ledger
    WHERE txn_type_code
        IN ('DEPOSIT', 'TRANSFER_IN', 'INTEREST', 'WITHDRAWAL', 'TRANSFER_OUT', 'FEE')
),

-- Each cash movement of the ledger with its nearest ATM transaction.
cash_matches AS (
    SELECT l.txn_id, a.atm_txn_id, epoch_us(l.event_ts) - epoch_us(a.atm_txn_ts) AS gap_micros,
        a.atm_location_id
    FROM ledger l
    LEFT JOIN atm a
        ON a.account_id = l.account_id AND a.amount = l.amount
        AND a.atm_txn_type_code = 'CASH_' || l.txn_type_code
        AND abs(epoch_us(l.event_ts) - epoch_us(a.atm_txn_ts)) <= 300_000_000
    WHERE l.channel_code = 'ATM' AND l.txn_type_code IN ('DEPOSIT', 'WITHDRAWAL')
    QUALIFY 1 = row_number() OVER (PARTITION BY l.txn_id ORDER BY abs(gap_micros), a.atm_txn_id)
),

feed_arrivals AS (
    SELECT *, epoch_us(_ingested_at) - epoch_us(event_ts) AS lag_micros
    FROM (
        SELECT 'src_core_transaction' AS table_name, event_ts, _ingested_at
        FROM src_core_transaction
        UNION ALL SELECT 'src_atm_transaction', atm_txn_ts, _ingested_at FROM src_atm_transaction
        UNION ALL SELECT 'src_transfer_order', initiated_ts, _ingested_at FROM src_transfer_order
        UNION ALL SELECT 'src_app_event', event_ts, _ingested_at FROM src_app_event
    )
),

-- The three monthly loads, each the first to see the arrivals in [since, until).
loads(load_no, load_time, since, until) AS (
    VALUES
        (1, TIMESTAMPTZ '2024-01-01', TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2024-01-01'),
        (2, TIMESTAMPTZ '2024-02-01', TIMESTAMPTZ '2024-01-01', TIMESTAMPTZ '2024-02-01'),
        (3, TIMESTAMPTZ '2024-03-01', TIMESTAMPTZ '2024-02-01', TIMESTAMPTZ 'infinity')
)
