-- Accounts whose uncleared balance is below the cleared one, with the repair.
SELECT account_id, cleared_balance, uncleared_balance AS old_uncleared_balance,
       (cleared_balance + 10)::DECIMAL(38, 4) AS new_uncleared_balance
FROM accounts
WHERE uncleared_balance < cleared_balance
