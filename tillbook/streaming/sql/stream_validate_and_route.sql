-- Where each entry ends up once the whole feed has been streamed.
WITH judged AS (
    SELECT DISTINCT entry_id, account_id, coalesce(txn_ts, submitted_at) AS txn_ts, amount,
           upper(rtrim(txn_type, ' ')) AS kind,
           CASE WHEN account_id IS NULL OR kind IS NULL OR amount IS NULL THEN 'MISSING_FIELD'
                WHEN kind NOT IN ('CD', 'CW', 'CQD') THEN 'BAD_TYPE'
                WHEN amount < 0 THEN 'NEGATIVE_AMOUNT'
                WHEN kind = 'CQD' AND (cheque_no IS NULL OR cheque_date IS NULL)
                THEN 'CHEQUE_DETAILS'
                WHEN cheque_date < submitted_at - INTERVAL 6 MONTH THEN 'STALE_CHEQUE'
                WHEN upper(rtrim(status, ' ')) IS DISTINCT FROM 'O' THEN 'ACCOUNT_NOT_OPEN'
           END AS reason
    FROM txn_feed LEFT JOIN accounts USING (account_id)
)
SELECT entry_id, account_id, txn_ts, amount,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS destination, reason,
       reason IS NULL AND amount > 50000 AS high_value
FROM judged
