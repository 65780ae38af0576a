-- Incoming entries with the transaction ids that they get in the log.
SELECT entry_id,
       (SELECT coalesce(max(txn_id), 0) FROM txn_log)
           + row_number() OVER (ORDER BY submitted_at, entry_id) AS txn_id,
       coalesce(txn_ts, submitted_at) AS txn_ts, account_id,
       upper(rtrim(branch_id, ' ')) AS branch_id, upper(rtrim(txn_type, ' ')) AS txn_type,
       cheque_no, cheque_date, amount, user_id
FROM (SELECT DISTINCT * FROM txn_feed)
