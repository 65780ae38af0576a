-- Accounts by product and opening month, with subtotals.
WITH opened AS (
    SELECT upper(rtrim(product_id, ' ')) AS product_id, year(opened_at)::INTEGER AS opened_year,
           month(opened_at)::INTEGER AS opened_month
    FROM accounts
)
SELECT ['product_month', 'product', 'month', 'bank'][grouping(product_id, opened_year) + 1]
           AS grain,
       product_id, opened_year, opened_month, count(*) AS account_count
FROM opened
GROUP BY CUBE (product_id, (opened_year, opened_month))
