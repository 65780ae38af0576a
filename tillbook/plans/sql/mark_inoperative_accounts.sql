-- Open accounts with twelve or more idle months by April 2024.
SELECT account_id, coalesce(max(txn_ts), opened_at) AS last_active_at,
       date_diff('month', last_active_at, TIMESTAMP '2024-04-18')::INTEGER AS idle_months,
       'I' AS new_status
FROM accounts LEFT JOIN txn_log USING (account_id)
WHERE upper(rtrim(status, ' ')) = 'O'
GROUP BY account_id, opened_at
HAVING idle_months >= 12
