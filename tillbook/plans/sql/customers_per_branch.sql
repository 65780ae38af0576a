-- Customers and accounts per home branch.
SELECT upper(rtrim(branch_id, ' ')) AS branch_id, count(DISTINCT holder_name) AS customer_count,
       count(*) AS account_count,
       count(*) FILTER (upper(rtrim(status, ' ')) = 'O') AS open_accounts
FROM accounts
GROUP BY ALL
