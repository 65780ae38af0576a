-- Each branch's second-highest cleared balance.
WITH ranked AS (
    SELECT account_id, holder_name, address, upper(rtrim(branch_id, ' ')) AS branch_id,
           cleared_balance
    FROM accounts
    WHERE branch_id IS NOT NULL AND cleared_balance IS NOT NULL
)
SELECT *,
       dense_rank() OVER (PARTITION BY branch_id ORDER BY cleared_balance DESC) = 2 AS by_value,
       row_number() OVER (PARTITION BY branch_id ORDER BY cleared_balance DESC, account_id) = 2
           AS by_row,
       max(cleared_balance) OVER (PARTITION BY branch_id) = max(cleared_balance) OVER ()
           AS in_top_branch
FROM ranked
QUALIFY by_value OR by_row
