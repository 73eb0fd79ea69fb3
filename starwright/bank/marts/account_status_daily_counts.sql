WITH calendar AS (
    SELECT account_id, unnest(generate_series(
        min(valid_from)::DATE, (max(max(valid_from)) OVER ())::DATE, INTERVAL 1 DAY
    ))::DATE AS date_sk
    FROM statuses
    GROUP BY account_id
),
held AS (
    SELECT c.account_id, date_sk, last(status_code ORDER BY valid_from) AS status_code
    FROM calendar c JOIN statuses s ON s.account_id = c.account_id AND valid_from::DATE <= date_sk
    GROUP BY ALL
),
compared AS (
    SELECT account_id, date_sk + days_ago AS date_sk, status_code, bool_or(days_ago = 0) AS today,
        bool_or(days_ago = 1) AS yesterday
    FROM (SELECT *, unnest([0, 1]) AS days_ago FROM held)
    GROUP BY ALL
)
SELECT date_sk, status_code, count(*) FILTER (today) AS account_count,
    count(*) FILTER (today AND NOT yesterday) AS entered_count,
    count(*) FILTER (yesterday AND NOT today) AS left_count
FROM compared
WHERE date_sk <= (SELECT max(date_sk) FROM calendar)
GROUP BY ALL
