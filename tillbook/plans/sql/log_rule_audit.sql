-- Each logged row with each rule that it breaks.
SELECT txn_id, 'BAD_TYPE' AS reason, account_id FROM txn_log
WHERE upper(rtrim(txn_type, ' ')) NOT IN ('CD', 'CW', 'CQD')
UNION ALL
SELECT txn_id, 'NEGATIVE_AMOUNT', account_id FROM txn_log WHERE amount < 0
UNION ALL
SELECT txn_id, 'CHEQUE_DETAILS', account_id FROM txn_log
WHERE upper(rtrim(txn_type, ' ')) = 'CQD' AND (cheque_no IS NULL OR cheque_date IS NULL)
UNION ALL
SELECT txn_id, 'STALE_CHEQUE', account_id FROM txn_log WHERE cheque_date < txn_ts - INTERVAL 6 MONTH
UNION ALL
SELECT txn_id, 'ACCOUNT_NOT_OPEN', account_id
FROM txn_log ANTI JOIN (FROM accounts WHERE upper(rtrim(status, ' ')) = 'O') USING (account_id)
