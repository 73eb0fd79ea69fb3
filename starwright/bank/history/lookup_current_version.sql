SELECT event_id, count(*) FILTER (is_current) AS current_matches,
    max(valid_from) FILTER (is_current) AS address_from,
    first(prefecture_code ORDER BY valid_from DESC) FILTER (is_current) AS prefecture_code,
    count(valid_from) > 0 AND current_matches = 0 AS only_in_history
FROM app e
LEFT JOIN addresses a ON a.customer_id = e.customer_id
    AND valid_from <= event_ts AND event_ts < coalesce(valid_to, 'infinity')
GROUP BY event_id
