WITH
split AS (SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
),
judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content,
        content != '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes
    FROM lines
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (goes) AS n_removed,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text
FROM judged
GROUP BY doc_id
