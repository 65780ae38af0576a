-- Stored accounts that the updates alter, before and after.
WITH versions AS (
    SELECT * REPLACE (upper(rtrim(branch_id, ' ')) AS branch_id,
                      upper(rtrim(product_id, ' ')) AS product_id,
                      upper(rtrim(status, ' ')) AS status),
           row_number() OVER (ORDER BY changed_at NULLS FIRST, change_id) AS turn
    FROM (FROM accounts UNION ALL BY NAME FROM account_changes WHERE NOT is_opening)
    SEMI JOIN accounts USING (account_id)
), images AS (
    SELECT account_id,
           first(holder_name ORDER BY turn) AS old_holder_name,
           arg_max(holder_name, turn) AS new_holder_name,
           first(address ORDER BY turn) AS old_address,
           arg_max(address, turn) AS new_address,
           first(branch_id ORDER BY turn) AS old_branch_id,
           arg_max(branch_id, turn) AS new_branch_id,
           first(product_id ORDER BY turn) AS old_product_id,
           arg_max(product_id, turn) AS new_product_id,
           first(opened_at ORDER BY turn) AS old_opened_at,
           arg_max(opened_at, turn) AS new_opened_at,
           first(cleared_balance ORDER BY turn) AS old_cleared_balance,
           arg_max(cleared_balance, turn) AS new_cleared_balance,
           first(uncleared_balance ORDER BY turn) AS old_uncleared_balance,
           arg_max(uncleared_balance, turn) AS new_uncleared_balance,
           first(status ORDER BY turn) AS old_status,
           arg_max(status, turn) AS new_status
    FROM versions
    GROUP BY account_id
)
SELECT * EXCLUDE (before, after)
FROM (SELECT *, row(*COLUMNS('^old_')) AS before, row(*COLUMNS('^new_')) AS after FROM images)
WHERE before IS DISTINCT FROM after
