-- Each high-value row with its partner of equal content in the log.
WITH numbered AS (
    SELECT diverted, txn_id, account_id, amount,
           dense_rank() OVER (ORDER BY txn_ts, account_id, upper(rtrim(branch_id, ' ')),
                                       upper(rtrim(txn_type, ' ')), cheque_no, cheque_date,
                                       amount, user_id) AS content
    FROM (SELECT true AS diverted, * FROM high_value_txns UNION ALL SELECT false, * FROM txn_log)
), copies AS (
    SELECT *, row_number() OVER (PARTITION BY diverted, content ORDER BY txn_id) AS k FROM numbered
)
SELECT h.txn_id AS high_value_id, h.account_id, h.amount, l.txn_id AS log_txn_id,
       l.txn_id IS NOT NULL AS in_log
FROM (FROM copies WHERE diverted) h LEFT JOIN (FROM copies WHERE NOT diverted) l USING (content, k)
