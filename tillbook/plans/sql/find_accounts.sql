-- The standing searches of the account master.
WITH master AS (
    SELECT * REPLACE (upper(rtrim(branch_id, ' ')) AS branch_id,
                      upper(rtrim(product_id, ' ')) AS product_id,
                      upper(rtrim(status, ' ')) AS status)
    FROM accounts
)
SELECT 'by_id' AS search_name, * FROM master WHERE account_id IN (101, 102)
UNION ALL
SELECT 'by_balance', * FROM master WHERE cleared_balance > 1000 AND cleared_balance < 2000
