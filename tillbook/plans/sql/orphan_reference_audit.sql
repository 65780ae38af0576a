-- Values that point to no row of their master table.
WITH txns AS (
    SELECT 'txn_log' AS source, * FROM txn_log
    UNION ALL SELECT 'high_value_txns', * FROM high_value_txns
), pointers (child_table, child_column, missing_key) AS (
    SELECT source, 'account_id', account_id::VARCHAR FROM txns
    UNION ALL SELECT source, 'branch_id', upper(rtrim(branch_id, ' ')) FROM txns
    UNION ALL SELECT source, 'user_id', user_id::VARCHAR FROM txns
    UNION ALL SELECT 'accounts', 'branch_id', upper(rtrim(branch_id, ' ')) FROM accounts
    UNION ALL SELECT 'accounts', 'product_id', upper(rtrim(product_id, ' ')) FROM accounts
    UNION ALL SELECT 'branches', 'region_id', region_id::VARCHAR FROM branches
), masters (child_column, missing_key) AS (
    SELECT 'account_id', account_id::VARCHAR FROM accounts
    UNION ALL SELECT 'branch_id', upper(rtrim(branch_id, ' ')) FROM branches
    UNION ALL SELECT 'user_id', user_id::VARCHAR FROM bank_users
    UNION ALL SELECT 'product_id', upper(rtrim(product_id, ' ')) FROM products
    UNION ALL SELECT 'region_id', region_id::VARCHAR FROM regions
)
SELECT child_table, child_column, missing_key, count(*) AS orphan_rows
FROM pointers ANTI JOIN masters USING (child_column, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
