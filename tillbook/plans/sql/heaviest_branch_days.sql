-- Each branch's heaviest days of the last rolling month.
WITH days AS (
    SELECT upper(rtrim(branch_id, ' ')) AS branch_id, txn_ts::DATE AS day, count(*) AS txns,
           sum(amount) FILTER (upper(rtrim(txn_type, ' ')) = 'CD') AS deposited
    FROM txn_log
    WHERE branch_id IS NOT NULL AND txn_ts >= '2024-03-18 15:00:00'
    GROUP BY ALL
)
SELECT branch_id, first(day ORDER BY txns DESC, day) AS busiest_date, max(txns) AS txn_count,
       first(day ORDER BY deposited DESC, day) FILTER (deposited IS NOT NULL) AS top_deposit_date,
       max(deposited) AS total_cash_deposits
FROM days
GROUP BY branch_id
