-- The table to which each incoming entry goes.
SELECT DISTINCT entry_id,
       CASE WHEN amount > 50000 THEN 'high_value_txns' ELSE 'txn_log' END AS destination,
       coalesce(txn_ts, submitted_at) AS txn_ts, account_id,
       upper(rtrim(branch_id, ' ')) AS branch_id, upper(rtrim(txn_type, ' ')) AS txn_type,
       cheque_no, cheque_date, amount, user_id
FROM txn_feed
