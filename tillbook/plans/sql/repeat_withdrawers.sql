-- Days of the last 20 on which an account withdrew cash more than once.
SELECT account_id, txn_ts::DATE AS txn_date, holder_name, count(*) AS withdrawal_count,
       sum(amount) AS total_amount
FROM accounts JOIN txn_log USING (account_id)
WHERE upper(rtrim(txn_type, ' ')) = 'CW' AND txn_ts >= '2024-03-29 15:00:00'
GROUP BY ALL
HAVING withdrawal_count >= 2
