-- The outcome for each key of each delete request.
WITH txns AS (
    SELECT * FROM txn_log UNION ALL SELECT * FROM high_value_txns
), named (request_id, table_name, key_value) AS (
    SELECT request_id, 'products', upper(rtrim(product_id, ' ')) FROM delete_requests
    UNION SELECT request_id, 'branches', upper(rtrim(branch_id, ' ')) FROM delete_requests
    UNION SELECT request_id, 'regions', region_id::VARCHAR FROM delete_requests
    UNION SELECT request_id, 'bank_users', user_id::VARCHAR FROM delete_requests
    UNION SELECT request_id, 'accounts', account_id::VARCHAR FROM delete_requests
), present (table_name, key_value) AS (
    SELECT 'products', upper(rtrim(product_id, ' ')) FROM products
    UNION SELECT 'branches', upper(rtrim(branch_id, ' ')) FROM branches
    UNION SELECT 'regions', region_id::VARCHAR FROM regions
    UNION SELECT 'bank_users', user_id::VARCHAR FROM bank_users
    UNION SELECT 'accounts', account_id::VARCHAR FROM accounts
), used (table_name, key_value) AS (
    SELECT 'products', upper(rtrim(product_id, ' ')) FROM accounts
    UNION SELECT 'branches', upper(rtrim(branch_id, ' ')) FROM accounts
    UNION SELECT 'branches', upper(rtrim(branch_id, ' ')) FROM txns
    UNION SELECT 'regions', region_id::VARCHAR FROM branches
    UNION SELECT 'bank_users', user_id::VARCHAR FROM txns
    UNION SELECT 'accounts', account_id::VARCHAR FROM txns
), judged AS (
    SELECT request_id, table_name, key_value,
           CASE WHEN present.key_value IS NULL THEN 'NOT_FOUND'
                WHEN used.key_value IS NOT NULL THEN 'IN_USE' END AS obstacle
    FROM named
    LEFT JOIN present USING (table_name, key_value)
    LEFT JOIN used USING (table_name, key_value)
    WHERE key_value IS NOT NULL
)
SELECT request_id, table_name, key_value,
       CASE WHEN obstacle IS NOT NULL THEN obstacle
            WHEN bool_or(obstacle = 'IN_USE') OVER (PARTITION BY request_id) THEN 'CANCELLED'
            ELSE 'DELETED' END AS outcome
FROM judged
