-- Days of March 2024 on which a line left a savings account under 1,000.
WITH running AS (
    SELECT account_id, txn_ts, upper(rtrim(txn_type, ' ')) AS kind,
           coalesce(sum(CASE WHEN kind IN ('CD', 'CQD') THEN amount
                             WHEN kind = 'CW' THEN -amount END)
                        OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id), 0) AS balance
    FROM txn_log JOIN accounts USING (account_id)
    WHERE txn_ts < '2024-04-01' AND upper(rtrim(product_id, ' ')) = 'SB'
)
SELECT account_id, txn_ts::DATE AS txn_date, count(*) AS lines_below, min(balance) AS lowest_balance
FROM running
WHERE txn_ts >= '2024-03-01' AND balance < 1000
GROUP BY ALL
