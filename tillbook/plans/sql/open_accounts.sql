-- The verdict on each request to open an account.
WITH openings AS (
    SELECT DISTINCT * REPLACE (upper(rtrim(branch_id, ' ')) AS branch_id,
                               upper(rtrim(product_id, ' ')) AS product_id)
    FROM account_changes
    WHERE is_opening
), checked AS (
    SELECT *, CASE
        WHEN account_id IS NULL THEN 'MISSING_ID'
        WHEN branch_id IS NOT NULL
             AND branch_id NOT IN (SELECT upper(rtrim(branch_id, ' ')) FROM branches)
        THEN 'UNKNOWN_BRANCH'
        WHEN product_id IS NOT NULL
             AND product_id NOT IN (SELECT upper(rtrim(product_id, ' ')) FROM products)
        THEN 'UNKNOWN_PRODUCT'
        WHEN uncleared_balance < cleared_balance THEN 'BALANCE_ORDER'
        WHEN product_id = 'SB' AND cleared_balance < 1000 THEN 'BELOW_MINIMUM' END AS defect
    FROM openings
)
SELECT change_id, account_id, branch_id, product_id, coalesce(opened_at, changed_at) AS opened_at,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN account_id IN (SELECT account_id FROM accounts)
                 OR row_number() OVER (PARTITION BY account_id, defect
                                       ORDER BY changed_at, change_id) > 1
            THEN 'DUPLICATE_ID' END AS reason
FROM checked
