-- The least-squares line through each product's counts from April 2023 to March 2024.
WITH grid AS (
    SELECT upper(rtrim(product_id, ' ')) AS code, unnest(generate_series(1, 12)) AS x FROM products
), txns AS (
    SELECT upper(rtrim(product_id, ' ')) AS code, txn_id,
           date_diff('month', TIMESTAMP '2023-03-01', txn_ts) AS x
    FROM txn_log JOIN accounts USING (account_id)
), points AS (
    SELECT code, x, count(txn_id) AS y FROM grid LEFT JOIN txns USING (code, x) GROUP BY ALL
)
SELECT code AS product_id, sum(y)::BIGINT AS txn_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, intercept + 13 * slope AS next_month_estimate
FROM points
GROUP BY code
