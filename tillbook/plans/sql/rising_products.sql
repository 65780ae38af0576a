-- Each product's monthly counts for January to March 2024, and its months of growth.
WITH months AS (
    SELECT upper(rtrim(product_id, ' ')) AS code, strftime(txn_ts, '%Y-%m') AS month, count(*) AS n
    FROM txn_log JOIN accounts USING (account_id)
    WHERE txn_ts IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, n > lag(n, 1, 0) OVER (PARTITION BY code ORDER BY month) AS went_up FROM months
)
SELECT upper(rtrim(p.product_id, ' ')) AS product_id, product_name,
       coalesce(max(n) FILTER (month = '2024-01'), 0) AS first_count,
       coalesce(max(n) FILTER (month = '2024-02'), 0) AS second_count,
       coalesce(max(n) FILTER (month = '2024-03'), 0) AS third_count,
       first_count < second_count AND second_count < third_count AS rising,
       count(*) FILTER (went_up) AS months_up
FROM products p LEFT JOIN compared ON code = upper(rtrim(p.product_id, ' '))
GROUP BY p.product_id, product_name
