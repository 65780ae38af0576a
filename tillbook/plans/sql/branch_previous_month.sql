-- The transactions of branch BR1 in March 2024.
SELECT * REPLACE ('BR1' AS branch_id, upper(rtrim(txn_type, ' ')) AS txn_type)
FROM txn_log t
WHERE upper(rtrim(t.branch_id, ' ')) = 'BR1' AND txn_ts >= '2024-03-01' AND txn_ts < '2024-04-01'
