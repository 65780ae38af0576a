-- Holders of the highest and the lowest cleared balance.
SELECT account_id, holder_name, address, upper(rtrim(a.branch_id, ' ')) AS branch_id, branch_name,
       cleared_balance, cleared_balance = max(cleared_balance) OVER () AS is_highest,
       cleared_balance = min(cleared_balance) OVER () AS is_lowest
FROM accounts a
LEFT JOIN branches b ON upper(rtrim(b.branch_id, ' ')) = upper(rtrim(a.branch_id, ' '))
QUALIFY is_highest OR is_lowest
