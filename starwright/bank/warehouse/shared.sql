-- The star as the three monthly loads build it. A version exists from added_load on, and has its
-- end from closed_load on.
addresses_seen AS (
    FROM loads JOIN address_rows ON _ingested_at < until
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_no, customer_id ORDER BY ends_at DESC, valid_from DESC, age
    )
),
statuses_seen AS (
    FROM loads JOIN status_rows ON _ingested_at < until
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_no, account_id ORDER BY ends_at DESC, valid_from DESC, age
    )
),
customers_seen AS (
    FROM loads JOIN customer_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, customer_id)
),
accounts_seen AS (
    FROM loads JOIN account_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, account_id)
),
codes_seen AS (
    FROM loads JOIN code_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, code_set, code_value)
),
channels_seen AS (
    SELECT DISTINCT load_no, channel_code,
        (('0x' || md5(channel_code)[:16])::UBIGINT & 9223372036854775807)::BIGINT AS channel_sk
    FROM loads JOIN src_ref_channel ON _ingested_at < until
),
events_seen AS (
    FROM loads JOIN event_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, feed, event_id) AND process_name IS NOT NULL
),

customer_changes AS (
    SELECT load_no AS added_load, customer_id, legal_name AS name, birth_date, gender_code,
        status_code, address_line, city_name, prefecture_code,
        if(row_number() OVER member = 1, TIMESTAMPTZ '1900-01-01', c.load_time) AS valid_from
    FROM customers_seen c LEFT JOIN addresses_seen USING (load_no, customer_id)
    WINDOW member AS (PARTITION BY customer_id ORDER BY load_no)
    QUALIFY
        (legal_name, birth_date, gender_code, status_code, address_line, city_name, prefecture_code)
        IS DISTINCT FROM lag((
            legal_name, birth_date, gender_code, status_code, address_line, city_name,
            prefecture_code
        )) OVER member
),
customer_versions AS (
    SELECT
        (('0x' || md5(customer_id || '|' || epoch_us(valid_from))[:16])::UBIGINT
            & 9223372036854775807)::BIGINT AS customer_sk,
        *, lead(valid_from) OVER member AS valid_to, lead(added_load) OVER member AS closed_load
    FROM customer_changes
    WINDOW member AS (PARTITION BY customer_id ORDER BY added_load)
),

account_states AS (
    SELECT a.load_no, a.load_time, a.account_id, a.account_type_code,
        kind.code_name AS account_type_name, a.currency_code, currency.code_name AS currency_name,
        s.status_code, state.code_name AS status_name, a.opened_at,
        (a.account_type_code, a.currency_code, s.status_code) IS DISTINCT FROM
            lag((a.account_type_code, a.currency_code, s.status_code))
            OVER (PARTITION BY a.account_id ORDER BY a.load_no) AS starts_version
    FROM accounts_seen a
    LEFT JOIN statuses_seen s ON s.load_no = a.load_no AND s.account_id = a.account_id
    LEFT JOIN codes_seen kind ON kind.load_no = a.load_no
        AND kind.code_set = 'ACCOUNT_TYPE' AND kind.code_value = a.account_type_code
    LEFT JOIN codes_seen currency ON currency.load_no = a.load_no
        AND currency.code_set = 'CURRENCY' AND currency.code_value = a.currency_code
    LEFT JOIN codes_seen state ON state.load_no = a.load_no
        AND state.code_set = 'ACCOUNT_STATUS' AND state.code_value = s.status_code
),
account_changes AS (
    SELECT * EXCLUDE (load_no, load_time, starts_version),
        max(if(starts_version, load_no, NULL)) OVER member AS added_load,
        if(
            count_if(starts_version) OVER member = 1,
            TIMESTAMPTZ '1900-01-01',
            max(if(starts_version, load_time, NULL)) OVER member
        ) AS valid_from
    FROM account_states
    WINDOW member AS (PARTITION BY account_id ORDER BY load_no)
    QUALIFY lead(starts_version, 1, true) OVER member
),
account_versions AS (
    SELECT
        (('0x' || md5(account_id || '|' || epoch_us(valid_from))[:16])::UBIGINT
            & 9223372036854775807)::BIGINT AS account_sk,
        *, lead(valid_from) OVER member AS valid_to, lead(added_load) OVER member AS closed_load
    FROM account_changes
    WINDOW member AS (PARTITION BY account_id ORDER BY added_load)
),

-- The events that each load writes: all at first, and then those beyond the high-water mark.
written_by_second AS (
    FROM events_seen e
    WHERE load_no = 1 OR load_no = 2 AND event_ts > (
        SELECT coalesce(max(event_ts), '1900-01-01')
        FROM events_seen WHERE load_no = 1 AND process_name = e.process_name
    )
),
written AS (
    FROM written_by_second
    UNION ALL
    FROM events_seen e
    WHERE load_no = 3 AND event_ts > (
        SELECT coalesce(max(event_ts), '1900-01-01')
        FROM written_by_second WHERE process_name = e.process_name
    )
),
written_with_keys AS (
    SELECT e.load_no AS written_load, e.process_name, e.event_id, e.event_ts,
        e.event_ts::DATE AS date_sk, coalesce(c.customer_sk, 0) AS customer_sk,
        coalesce(a.account_sk, 0) AS account_sk, coalesce(h.channel_sk, 0) AS channel_sk,
        e.amount, e.fee_amount, e.dest_bank_code, e.dest_branch_code,
        coalesce(c.customer_id, 'UNKNOWN') AS customer_id,
        coalesce(c.valid_from, '1900-01-01') AS customer_from,
        coalesce(a.account_id, 'UNKNOWN') AS account_id,
        coalesce(a.valid_from, '1900-01-01') AS account_from,
        coalesce(h.channel_code, 'UNK') AS channel_code,
        e.customer_id AS named_customer, e.account_id AS named_account,
        e.channel_code AS named_channel
    FROM written e
    LEFT JOIN customer_versions c
        ON c.customer_id = e.customer_id AND c.added_load <= e.load_no AND c.valid_from <= event_ts
        AND (c.closed_load IS NULL OR c.closed_load > e.load_no OR event_ts < c.valid_to)
    LEFT JOIN account_versions a
        ON a.account_id = e.account_id AND a.added_load <= e.load_no AND a.valid_from <= event_ts
        AND (a.closed_load IS NULL OR a.closed_load > e.load_no OR event_ts < a.valid_to)
    LEFT JOIN channels_seen h ON h.load_no = e.load_no AND h.channel_code = e.channel_code
),
facts_after_load AS (
    FROM loads JOIN written_with_keys ON written_load <= load_no
    QUALIFY written_load = max(written_load) OVER (PARTITION BY load_no, process_name, event_id)
),
stored_facts AS (FROM facts_after_load WHERE load_no = 3),

calendar_after_load AS (
    SELECT load_no,
        unnest(generate_series(min(event_ts)::DATE, load_time::DATE + 30, INTERVAL 1 DAY))::DATE
            AS date_sk
    FROM loads JOIN (
        SELECT event_ts, _ingested_at FROM event_rows
        UNION ALL SELECT atm_txn_ts, _ingested_at FROM src_atm_transaction
    ) ON _ingested_at < until
    GROUP BY load_no, load_time
)
