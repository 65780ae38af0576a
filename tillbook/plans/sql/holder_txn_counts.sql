-- Transactions per holder over two years of whole days.
SELECT holder_name, count(*) AS txn_count
FROM accounts JOIN txn_log USING (account_id)
WHERE txn_ts::DATE BETWEEN '2022-04-04' AND '2024-04-04'
GROUP BY holder_name
