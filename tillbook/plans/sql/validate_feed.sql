-- Every rule that each incoming entry breaks.
WITH entries AS (
    SELECT DISTINCT * REPLACE (upper(rtrim(txn_type, ' ')) AS txn_type,
                               coalesce(txn_ts, submitted_at) AS txn_ts)
    FROM txn_feed
), counted AS (
    SELECT entry_id, row_number() OVER (
               PARTITION BY account_id, txn_type,
                   date_trunc(CASE txn_type WHEN 'CW' THEN 'day' ELSE 'month' END, txn_ts)
               ORDER BY entry_id IS NOT NULL, txn_ts, entry_id) > 3
           AND account_id IS NOT NULL AS over_limit
    FROM (SELECT entry_id, account_id, txn_type, txn_ts FROM entries
          UNION ALL SELECT NULL, account_id, upper(rtrim(txn_type, ' ')), txn_ts FROM txn_log)
)
SELECT entry_id, account_id, txn_ts,
       concat_ws(',',
           CASE WHEN txn_type NOT IN ('CD', 'CW', 'CQD') THEN 'BAD_TYPE' END,
           CASE WHEN amount < 0 THEN 'NEGATIVE_AMOUNT' END,
           CASE WHEN txn_type = 'CQD' AND (cheque_no IS NULL OR cheque_date IS NULL)
                THEN 'CHEQUE_DETAILS' END,
           CASE WHEN cheque_date < submitted_at - INTERVAL 6 MONTH THEN 'STALE_CHEQUE' END,
           CASE WHEN upper(rtrim(status, ' ')) IS DISTINCT FROM 'O' THEN 'ACCOUNT_NOT_OPEN' END,
           CASE WHEN over_limit AND txn_type = 'CW' THEN 'DAILY_WITHDRAWAL_COUNT' END,
           CASE WHEN over_limit AND txn_type = 'CD' THEN 'MONTHLY_DEPOSIT_COUNT' END) AS reasons,
       reasons = '' AS valid
FROM entries JOIN counted USING (entry_id) LEFT JOIN accounts USING (account_id)
