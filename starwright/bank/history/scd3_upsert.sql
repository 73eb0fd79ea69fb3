WITH seen AS (
    FROM loads JOIN customer_rows ON _ingested_at < until
    QUALIFY age = min(age) OVER (PARTITION BY load_no, customer_id)
),
compared AS (
    SELECT *, lag(segment_code) OVER member AS previous,
        row_number() OVER member > 1 AND previous IS DISTINCT FROM segment_code AS changed
    FROM seen
    WINDOW member AS (PARTITION BY customer_id ORDER BY load_no)
)
SELECT customer_id, last(segment_code ORDER BY load_no) AS segment_code,
    last(previous ORDER BY load_no) FILTER (changed) AS previous_segment_code,
    max(load_time) FILTER (changed) AS changed_at, count(*) FILTER (changed) AS change_count
FROM compared
GROUP BY customer_id
