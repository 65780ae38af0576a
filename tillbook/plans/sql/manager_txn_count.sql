-- Today's transactions entered by a manager.
SELECT count(*) AS txn_count
FROM txn_log JOIN bank_users USING (user_id)
WHERE txn_ts::DATE = '2024-04-18' AND upper(rtrim(designation, ' ')) = 'MANAGER'
