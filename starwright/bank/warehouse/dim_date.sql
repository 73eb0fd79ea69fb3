SELECT date_sk, year(date_sk) AS year, quarter(date_sk) AS quarter, month(date_sk) AS month,
    day(date_sk) AS day, dayofweek(date_sk) AS weekday
FROM calendar_after_load
WHERE load_no = 3
