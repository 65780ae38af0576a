-- Today's amounts by type and branch.
SELECT upper(rtrim(txn_type, ' ')) AS txn_type, upper(rtrim(branch_id, ' ')) AS branch_id,
       sum(amount) AS total_amount
FROM txn_log
WHERE txn_ts::DATE = '2024-04-18'
GROUP BY ALL
