-- Accounts per holder name.
SELECT holder_name, count(*) AS account_count FROM accounts GROUP BY holder_name
