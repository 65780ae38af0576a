-- Incoming batches, each committed only if none of its entries breaks a rule.
WITH entries AS (
    SELECT DISTINCT * REPLACE (upper(rtrim(txn_type, ' ')) AS txn_type,
                               coalesce(txn_ts, submitted_at) AS txn_ts)
    FROM txn_feed
), counted AS (
    SELECT entry_id, row_number() OVER (
               PARTITION BY account_id, txn_type,
                   date_trunc(CASE txn_type WHEN 'CW' THEN 'day' ELSE 'month' END, txn_ts)
               ORDER BY entry_id IS NOT NULL, txn_ts, entry_id) AS seq_no
    FROM (SELECT entry_id, account_id, txn_type, txn_ts FROM entries
          UNION ALL SELECT NULL, account_id, upper(rtrim(txn_type, ' ')), txn_ts FROM txn_log)
), judged AS (
    SELECT batch_id, entry_id,
           txn_type NOT IN ('CD', 'CW', 'CQD') OR amount < 0
               OR (txn_type = 'CQD' AND (cheque_no IS NULL OR cheque_date IS NULL))
               OR cheque_date < submitted_at - INTERVAL 6 MONTH
               OR (upper(rtrim(status, ' ')) IS DISTINCT FROM 'O')
               OR (txn_type IN ('CD', 'CW') AND seq_no > 3) AS bad
    FROM entries JOIN counted USING (entry_id) LEFT JOIN accounts USING (account_id)
)
SELECT batch_id, count(*) AS entry_count, count(*) FILTER (bad) AS bad_count,
       min(entry_id) FILTER (bad) AS first_bad_entry_id, bad_count = 0 AS committed
FROM judged
GROUP BY batch_id
