SELECT txn_id, _ingested_at, event_ts::DATE AS date_sk, year(date_sk) AS year,
    quarter(date_sk) AS quarter, month(date_sk) AS month, day(date_sk) AS day,
    dayofweek(date_sk) AS weekday, date_sk + 30 AS horizon_date,
    (date_sk + TIME '09:00:00')::TIMESTAMPTZ AS nine_oclock_ts,
    event_ts + INTERVAL 30 MINUTE AS posting_due_ts, posted_ts > posting_due_ts AS posted_late,
    DATE '2024-03-01' - date_sk AS age_days
FROM src_core_transaction
