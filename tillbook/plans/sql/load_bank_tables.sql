-- Control totals of the seven stored tables.
WITH facts (table_name, changed, has_null, money) AS (
    SELECT 'regions', false, region_name IS NULL, NULL::DECIMAL(19, 4) FROM regions
    UNION ALL
    SELECT 'branches', branch_id <> upper(rtrim(branch_id, ' ')),
           branch_name IS NULL OR region_id IS NULL, NULL
    FROM branches
    UNION ALL
    SELECT 'products', product_id <> upper(rtrim(product_id, ' ')), product_name IS NULL, NULL
    FROM products
    UNION ALL
    SELECT 'bank_users', false, designation IS NULL, NULL FROM bank_users
    UNION ALL
    SELECT 'accounts',
           branch_id <> upper(rtrim(branch_id, ' ')) OR product_id <> upper(rtrim(product_id, ' '))
               OR status <> upper(rtrim(status, ' ')),
           holder_name IS NULL OR address IS NULL OR branch_id IS NULL OR product_id IS NULL
               OR opened_at IS NULL OR cleared_balance IS NULL OR uncleared_balance IS NULL
               OR status IS NULL,
           cleared_balance
    FROM accounts
    UNION ALL
    SELECT source,
           branch_id <> upper(rtrim(branch_id, ' ')) OR txn_type <> upper(rtrim(txn_type, ' ')),
           txn_ts IS NULL OR account_id IS NULL OR branch_id IS NULL OR txn_type IS NULL
               OR cheque_no IS NULL OR cheque_date IS NULL OR amount IS NULL OR user_id IS NULL,
           amount
    FROM (SELECT 'txn_log' AS source, * FROM txn_log
          UNION ALL SELECT 'high_value_txns', * FROM high_value_txns)
)
SELECT t.table_name, count(f.table_name) AS row_count, count(*) FILTER (changed) AS changed_rows,
       count(*) FILTER (has_null) AS rows_with_null, sum(money) AS money_total
FROM unnest(['regions', 'branches', 'products', 'bank_users', 'accounts', 'txn_log',
             'high_value_txns']) t (table_name)
LEFT JOIN facts f ON f.table_name = t.table_name
GROUP BY t.table_name
