SELECT 'fact_' || process_name AS fact_name, event_id, event_ts, event_ts::DATE AS date_sk, amount,
    fee_amount, coalesce(c.customer_id, 'UNKNOWN') AS customer_id,
    coalesce(c.valid_from, '1900-01-01') AS customer_from,
    coalesce(a.account_id, 'UNKNOWN') AS account_id,
    coalesce(a.valid_from, '1900-01-01') AS account_from,
    coalesce(h.channel_code, 'UNK') AS channel_code
FROM business_events e
JOIN loads l ON e._ingested_at >= since AND e._ingested_at < until
LEFT JOIN customer_versions c
    ON c.customer_id = e.customer_id AND c.added_load <= l.load_no AND c.valid_from <= event_ts
    AND (c.closed_load IS NULL OR c.closed_load > l.load_no OR event_ts < c.valid_to)
LEFT JOIN account_versions a
    ON a.account_id = e.account_id AND a.added_load <= l.load_no AND a.valid_from <= event_ts
    AND (a.closed_load IS NULL OR a.closed_load > l.load_no OR event_ts < a.valid_to)
LEFT JOIN channels_seen h ON h.load_no = l.load_no AND h.channel_code = e.channel_code
