-- Log rows that are equal but for their id.
WITH txns AS (
    SELECT * REPLACE (upper(rtrim(branch_id, ' ')) AS branch_id,
                      upper(rtrim(txn_type, ' ')) AS txn_type)
    FROM txn_log
)
SELECT min(txn_id) AS first_txn_id, account_id, txn_ts, txn_type, amount, count(*) AS copies,
       (coalesce(CASE WHEN txn_type IN ('CD', 'CQD') THEN amount
                      WHEN txn_type = 'CW' THEN -amount END, 0)
           * (count(*) - 1))::DECIMAL(38, 4) AS overposted
FROM txns
GROUP BY txn_ts, account_id, branch_id, txn_type, cheque_no, cheque_date, amount, user_id
HAVING count(*) > 1
