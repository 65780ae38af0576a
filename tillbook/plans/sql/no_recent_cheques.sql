-- Accounts without a cheque deposit in the last 15 days.
SELECT account_id, holder_name
FROM accounts ANTI JOIN (
    FROM txn_log WHERE upper(rtrim(txn_type, ' ')) = 'CQD' AND txn_ts >= '2024-04-03 15:00:00'
) USING (account_id)
