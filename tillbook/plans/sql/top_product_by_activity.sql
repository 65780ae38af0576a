-- The product with the most transactions per active month over the last six months.
SELECT upper(rtrim(p.product_id, ' ')) AS product_id, product_name,
       count(*) // count(DISTINCT date_trunc('month', txn_ts)) AS avg_monthly_txns
FROM txn_log JOIN accounts a USING (account_id)
JOIN products p ON upper(rtrim(a.product_id, ' ')) = upper(rtrim(p.product_id, ' '))
WHERE txn_ts >= '2023-10-18 15:00:00'
GROUP BY ALL
ORDER BY 3 DESC, 1
LIMIT 1
