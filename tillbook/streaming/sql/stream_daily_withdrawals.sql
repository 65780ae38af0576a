-- Cash withdrawals per account and day once the whole feed has been streamed.
SELECT account_id, coalesce(txn_ts, submitted_at)::DATE AS txn_date, count(*) AS withdrawal_count,
       count(*) > 3 AS over_count_limit,
       round(coalesce(sum(amount), 0), 2)::DECIMAL(38, 4) AS total_withdrawn,
       round(greatest(total_withdrawn - 50000, 0) * 0.01, 2)::DECIMAL(38, 4) AS fee
FROM (SELECT DISTINCT * FROM txn_feed)
WHERE upper(rtrim(txn_type, ' ')) = 'CW' AND account_id IS NOT NULL
GROUP BY account_id, txn_date
