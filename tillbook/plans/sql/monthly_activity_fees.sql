-- The fee on transactions beyond a month's five free ones, per account and counted bank-wide.
WITH txns AS (
    SELECT account_id, date_trunc('month', txn_ts)::DATE AS month_start,
           row_number() OVER (PARTITION BY month_start ORDER BY txn_ts, txn_id) AS bank_seq
    FROM txn_log
    WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL
)
SELECT account_id, month_start, count(*) AS txn_count,
       (50 * greatest(count(*) - 5, 0))::DECIMAL(38, 4) AS fee,
       (50 * count(*) FILTER (bank_seq > 5))::DECIMAL(38, 4) AS bank_wide_fee
FROM txns
GROUP BY account_id, month_start
