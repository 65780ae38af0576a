-- Savings accounts with less than 1,000 cleared.
SELECT account_id, holder_name, upper(rtrim(branch_id, ' ')) AS branch_id, cleared_balance,
       (1000 - cleared_balance)::DECIMAL(38, 4) AS shortfall
FROM accounts
WHERE upper(rtrim(product_id, ' ')) = 'SB' AND cleared_balance < 1000
