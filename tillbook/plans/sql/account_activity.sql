-- Each active account's last transaction time and count.
SELECT account_id, holder_name, max(txn_ts) AS last_txn_at, count(*) AS txn_count
FROM accounts JOIN txn_log USING (account_id)
GROUP BY ALL
