SELECT transfer_id, status_code, amount, initiated_ts, settled_ts, pending_seen_at, sent_seen_at,
    finished_seen_at, epoch_us(settled_ts) - epoch_us(initiated_ts) AS settle_micros,
    (finished_seen_at IS NOT NULL AND status_code IN ('PENDING', 'SENT')) IS true AS went_back
FROM transfers
JOIN (
    SELECT transfer_id, min(_ingested_at) FILTER (status_code = 'PENDING') AS pending_seen_at,
        min(_ingested_at) FILTER (status_code = 'SENT') AS sent_seen_at,
        min(_ingested_at) FILTER (status_code IN ('SETTLED', 'FAILED')) AS finished_seen_at
    FROM src_transfer_order
    GROUP BY transfer_id
) USING (transfer_id)
