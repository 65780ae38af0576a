-- Each branch's closing report per day.
WITH txns AS (
    SELECT upper(rtrim(t.branch_id, ' ')) AS here, txn_ts::DATE AS txn_date, amount,
           upper(rtrim(txn_type, ' ')) AS kind, upper(rtrim(a.branch_id, ' ')) AS home,
           upper(rtrim(designation, ' ')) AS grade
    FROM txn_log t LEFT JOIN accounts a USING (account_id) LEFT JOIN bank_users USING (user_id)
    WHERE t.branch_id IS NOT NULL AND txn_ts IS NOT NULL
), days AS (
    SELECT here AS branch_id, txn_date, count(*) AS txn_count,
           coalesce(sum(amount) FILTER (kind = 'CD'), 0) AS cash_in,
           coalesce(sum(amount) FILTER (kind = 'CW'), 0) AS cash_out,
           coalesce(sum(amount) FILTER (kind = 'CQD'), 0) AS cheques_in,
           count(*) FILTER (grade = 'MANAGER') AS manager_txns,
           count(*) FILTER (home <> here) AS visitor_txns,
           count(*) FILTER (amount > 50000) AS high_value_count
    FROM txns
    GROUP BY ALL
)
SELECT *, sum(cash_in - cash_out) OVER (PARTITION BY branch_id ORDER BY txn_date) AS cash_position
FROM days
