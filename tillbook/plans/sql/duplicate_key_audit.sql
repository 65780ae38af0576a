-- Master keys that are null or repeated once the waiting openings are added.
WITH keys (table_name, key_value) AS (
    SELECT 'accounts', account_id::VARCHAR FROM accounts
    UNION ALL
    SELECT 'accounts', account_id::VARCHAR FROM (SELECT DISTINCT * FROM account_changes)
    WHERE is_opening
    UNION ALL SELECT 'branches', upper(rtrim(branch_id, ' ')) FROM branches
    UNION ALL SELECT 'products', upper(rtrim(product_id, ' ')) FROM products
    UNION ALL SELECT 'regions', region_id::VARCHAR FROM regions
)
SELECT table_name, key_value, count(*) AS occurrences
FROM keys
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
