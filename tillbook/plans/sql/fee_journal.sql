-- Each day's fees on the stored log, and on the log with the feed and the amendments in it.
WITH changes AS (
    SELECT txn_id,
           last(new_amount ORDER BY amended_at, amendment_id)
               FILTER (new_amount IS NOT NULL) AS new_amount,
           last(new_txn_type ORDER BY amended_at, amendment_id)
               FILTER (new_txn_type IS NOT NULL) AS new_txn_type
    FROM txn_amendments
    GROUP BY txn_id
), both_logs AS (
    SELECT false AS is_final, account_id, txn_ts, txn_type, amount FROM txn_log
    UNION ALL
    SELECT true, account_id, txn_ts, coalesce(new_txn_type, txn_type), coalesce(new_amount, amount)
    FROM txn_log LEFT JOIN changes USING (txn_id)
    UNION ALL
    SELECT true, account_id, coalesce(txn_ts, submitted_at), txn_type, amount
    FROM (SELECT DISTINCT * FROM txn_feed)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY is_final, account_id, date_trunc('month', txn_ts)
                                 ORDER BY txn_ts) AS nth
    FROM both_logs SEMI JOIN accounts USING (account_id)
    WHERE txn_ts IS NOT NULL
), days AS (
    SELECT is_final, account_id, txn_ts::DATE AS fee_date, count(*) FILTER (nth > 5) AS charged,
           round(sum(amount) FILTER (upper(rtrim(txn_type, ' ')) = 'CW'), 2) AS withdrawn
    FROM numbered
    GROUP BY ALL
), fees AS (
    SELECT is_final, account_id, fee_date, 'ACTIVITY' AS kind, 50 * charged AS fee FROM days
    UNION ALL
    SELECT is_final, account_id, fee_date, 'WITHDRAWAL', round((withdrawn - 50000) * 0.01, 2)
    FROM days
)
SELECT account_id, fee_date, kind,
       coalesce(sum(fee) FILTER (NOT is_final), 0)::DECIMAL(38, 4) AS fee_before,
       coalesce(sum(fee) FILTER (is_final), 0)::DECIMAL(38, 4) AS fee_after,
       fee_after - fee_before AS adjustment
FROM fees
WHERE fee > 0
GROUP BY account_id, fee_date, kind
