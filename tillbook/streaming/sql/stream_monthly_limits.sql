-- Monthly counts and fees per account once the whole feed has been streamed.
WITH txns AS (
    SELECT true AS is_new, account_id, coalesce(txn_ts, submitted_at) AS txn_ts, txn_type
    FROM (SELECT DISTINCT * FROM txn_feed)
    UNION ALL
    SELECT false, account_id, txn_ts, txn_type FROM txn_log
)
SELECT account_id, date_trunc('month', txn_ts)::DATE AS month_start,
       count(*) FILTER (NOT is_new) AS logged_count, count(*) FILTER (is_new) AS new_count,
       count(*) FILTER (upper(rtrim(txn_type, ' ')) = 'CD') AS cash_deposits,
       greatest(cash_deposits - 3, 0) AS excess_deposits,
       (50 * least(new_count, greatest(count(*) - 5, 0)))::DECIMAL(38, 4) AS new_fee
FROM txns
WHERE account_id IS NOT NULL
GROUP BY account_id, month_start
HAVING new_count > 0
