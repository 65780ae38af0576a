-- Amounts of April 2024 by type and account.
SELECT upper(rtrim(txn_type, ' ')) AS txn_type, account_id, sum(amount) AS total_amount
FROM txn_log
WHERE txn_ts >= '2024-04-01' AND txn_ts < '2024-05-01'
GROUP BY ALL
