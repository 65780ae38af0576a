-- One overview per holder name.
WITH txns AS (
    SELECT holder_name, txn_ts, upper(rtrim(t.branch_id, ' ')) AS main_branch_id
    FROM txn_log t JOIN accounts USING (account_id)
), holdings AS (
    SELECT holder_name, count(*) AS account_count,
           count(DISTINCT upper(rtrim(product_id, ' '))) AS product_count,
           coalesce(sum(cleared_balance), 0) AS total_cleared
    FROM accounts
    WHERE holder_name IS NOT NULL
    GROUP BY holder_name
), activity AS (
    SELECT holder_name, count(*) AS txns, max(txn_ts) AS last_txn_at FROM txns GROUP BY holder_name
), favourites AS (
    SELECT holder_name, main_branch_id
    FROM txns
    WHERE main_branch_id IS NOT NULL
    GROUP BY holder_name, main_branch_id
    QUALIFY row_number() OVER (PARTITION BY holder_name ORDER BY count(*) DESC, main_branch_id) = 1
)
SELECT holdings.*, coalesce(txns, 0) AS txn_count, last_txn_at, main_branch_id
FROM holdings LEFT JOIN activity USING (holder_name) LEFT JOIN favourites USING (holder_name)
