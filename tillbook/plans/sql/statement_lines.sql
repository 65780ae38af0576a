-- Numbered statement lines of March 2024 with the running balance.
WITH running AS (
    SELECT *, upper(rtrim(txn_type, ' ')) AS kind,
           sum(CASE WHEN kind IN ('CD', 'CQD') THEN amount WHEN kind = 'CW' THEN -amount END)
               OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS balance
    FROM txn_log SEMI JOIN accounts USING (account_id)
    WHERE txn_ts < '2024-04-01'
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS line_no,
       txn_id, txn_ts, kind AS txn_type, coalesce(cheque_no, 0) AS cheque_no, amount,
       coalesce(balance, 0) AS running_balance
FROM running
WHERE txn_ts >= '2024-03-01'
