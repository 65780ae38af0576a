-- Cash deposits of the last five days by branch.
SELECT upper(rtrim(branch_id, ' ')) AS branch_id, sum(amount) AS total_cash_deposits
FROM txn_log
WHERE upper(rtrim(txn_type, ' ')) = 'CD' AND txn_ts >= '2024-04-13 15:00:00'
GROUP BY ALL
