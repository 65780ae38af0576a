-- Types other than cash deposit that each name and address used more than 15 days ago.
SELECT DISTINCT holder_name, address, upper(rtrim(txn_type, ' ')) AS txn_type
FROM accounts JOIN txn_log t USING (account_id)
WHERE upper(rtrim(t.txn_type, ' ')) <> 'CD' AND txn_ts < '2024-04-03 15:00:00'
