-- The 1% charge on cash withdrawn beyond 50,000 in a day.
SELECT account_id, txn_ts::DATE AS txn_date, count(*) AS withdrawal_count,
       round(sum(amount), 2)::DECIMAL(38, 4) AS total_withdrawn,
       round((total_withdrawn - 50000) * 0.01, 2)::DECIMAL(38, 4) AS fee
FROM txn_log
WHERE upper(rtrim(txn_type, ' ')) = 'CW' AND account_id IS NOT NULL AND txn_ts IS NOT NULL
GROUP BY account_id, txn_date
HAVING total_withdrawn > 50000
