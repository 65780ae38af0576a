-- Number, holder name and address of each account.
SELECT account_id, holder_name, address FROM accounts
