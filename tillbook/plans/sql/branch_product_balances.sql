-- Uncleared balances by branch and product.
SELECT upper(rtrim(branch_id, ' ')) AS branch_id, upper(rtrim(product_id, ' ')) AS product_id,
       sum(uncleared_balance) AS total_uncleared_balance
FROM accounts
GROUP BY ALL
