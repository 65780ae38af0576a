-- Every account's statement summary for March 2024.
WITH txns AS (
    SELECT account_id, upper(rtrim(txn_type, ' ')) AS kind, txn_ts >= '2024-03-01' AS inside,
           CASE WHEN kind IN ('CD', 'CQD') THEN amount WHEN kind = 'CW' THEN -amount END AS change
    FROM txn_log
    WHERE txn_ts < '2024-04-01'
)
SELECT account_id, holder_name, upper(rtrim(branch_id, ' ')) AS branch_id,
       upper(rtrim(product_id, ' ')) AS product_id, cleared_balance,
       'Mar' AS period_name, DATE '2024-03-31' AS period_end,
       count(*) FILTER (inside) AS txn_count,
       count(*) FILTER (inside AND kind = 'CD') AS cash_deposits,
       count(*) FILTER (inside AND kind = 'CW') AS cash_withdrawals,
       count(*) FILTER (inside AND kind = 'CQD') AS cheque_deposits,
       coalesce(sum(change) FILTER (NOT inside), 0) AS opening_balance,
       coalesce(sum(change), 0) AS closing_balance
FROM accounts LEFT JOIN txns USING (account_id)
GROUP BY ALL
