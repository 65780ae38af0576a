-- Holders of the second-highest and second-lowest cleared balance.
WITH sided AS (
    SELECT *, unnest(['high', 'low']) AS side,
           unnest([-cleared_balance, cleared_balance]) AS standing
    FROM accounts
    WHERE cleared_balance IS NOT NULL
)
SELECT side, account_id, holder_name, address, upper(rtrim(a.branch_id, ' ')) AS branch_id,
       branch_name, cleared_balance,
       coalesce(standing = nth_value(standing, 2) OVER whole_side, false) AS by_row,
       dense_rank() OVER whole_side = 2 AS by_value
FROM sided a LEFT JOIN branches b ON upper(rtrim(b.branch_id, ' ')) = upper(rtrim(a.branch_id, ' '))
WINDOW whole_side AS (PARTITION BY side ORDER BY standing
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY by_row OR by_value
