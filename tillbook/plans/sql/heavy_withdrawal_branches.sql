-- Branches that paid out more than 100,000 in the last rolling month.
SELECT upper(rtrim(branch_id, ' ')) AS branch_id, sum(amount) AS total_cash_withdrawals
FROM txn_log
WHERE upper(rtrim(txn_type, ' ')) = 'CW' AND txn_ts >= '2024-03-18 15:00:00'
GROUP BY ALL
HAVING total_cash_withdrawals > 100000
