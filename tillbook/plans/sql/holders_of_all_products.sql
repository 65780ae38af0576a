-- Customers with an account of every product.
SELECT holder_name, count(*) AS account_count
FROM accounts
WHERE holder_name IS NOT NULL
GROUP BY holder_name
HAVING list_has_all(list(upper(rtrim(product_id, ' '))),
                    (SELECT coalesce(list(upper(rtrim(product_id, ' '))), []) FROM products))
