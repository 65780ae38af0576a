-- The user with the most transactions today.
SELECT user_id, count(*) AS txn_count
FROM txn_log
WHERE txn_ts::DATE = '2024-04-18' AND user_id IS NOT NULL
GROUP BY user_id
ORDER BY txn_count DESC, user_id
LIMIT 1
