-- The product with the most accounts.
SELECT upper(rtrim(p.product_id, ' ')) AS product_id, count(*) AS account_count
FROM products p JOIN accounts a ON upper(rtrim(a.product_id, ' ')) = upper(rtrim(p.product_id, ' '))
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 1
