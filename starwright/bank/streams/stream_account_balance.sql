SELECT account_id, count(*) AS posting_count, sum(net) AS balance FROM postings GROUP BY account_id
