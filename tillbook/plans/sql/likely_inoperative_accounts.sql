-- Open accounts last active in May 2023.
SELECT account_id, holder_name, address, upper(rtrim(a.branch_id, ' ')) AS branch_id,
       upper(rtrim(product_id, ' ')) AS product_id,
       coalesce(max(txn_ts), max(opened_at)) AS last_active_at
FROM accounts a LEFT JOIN txn_log USING (account_id)
WHERE upper(rtrim(status, ' ')) = 'O'
GROUP BY ALL
HAVING last_active_at >= '2023-05-01' AND last_active_at < '2023-06-01'
