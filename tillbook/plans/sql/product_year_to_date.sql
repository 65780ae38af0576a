-- Money paid into and out of each product in 2024 so far.
WITH txns AS (
    SELECT upper(rtrim(product_id, ' ')) AS code, upper(rtrim(txn_type, ' ')) AS kind, amount
    FROM txn_log JOIN accounts USING (account_id)
    WHERE txn_ts >= '2024-01-01' AND txn_ts < '2024-04-18 15:00:00'
)
SELECT upper(rtrim(p.product_id, ' ')) AS product_id, product_name, count(code) AS txn_count,
       coalesce(sum(amount) FILTER (kind IN ('CD', 'CQD')), 0) AS paid_in,
       coalesce(sum(amount) FILTER (kind = 'CW'), 0) AS paid_out, paid_in - paid_out AS net_inflow
FROM products p LEFT JOIN txns ON code = upper(rtrim(p.product_id, ' '))
GROUP BY p.product_id, product_name
