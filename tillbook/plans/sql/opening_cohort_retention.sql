-- Each product's monthly intake of accounts, followed through March 2024.
WITH members AS (
    SELECT account_id, upper(rtrim(product_id, ' ')) AS product_id,
           date_trunc('month', opened_at)::DATE AS cohort_month
    FROM accounts
    WHERE product_id IS NOT NULL AND opened_at < '2024-04-01'
), member_months AS (
    SELECT *, unnest(generate_series(cohort_month, DATE '2024-03-01', INTERVAL 1 MONTH)) AS month
    FROM members
), activity AS (
    SELECT DISTINCT account_id, date_trunc('month', txn_ts) AS month
    FROM txn_log
    WHERE txn_ts < '2024-04-01'
), judged AS (
    SELECT *,
           EXISTS (FROM activity a WHERE a.account_id = m.account_id AND a.month = m.month) AS seen,
           EXISTS (FROM activity a WHERE a.account_id = m.account_id AND a.month >= m.month) AS kept
    FROM member_months m
)
SELECT product_id, cohort_month, date_diff('month', cohort_month, month)::INTEGER AS age_months,
       count(*) AS cohort_size, count(*) FILTER (seen) AS active_accounts,
       count(*) FILTER (kept) AS retained_accounts, retained_accounts / cohort_size AS retention
FROM judged
GROUP BY product_id, cohort_month, month
