-- Accounts opened at least twelve month boundaries before April 2024.
SELECT account_id, holder_name, address, upper(rtrim(branch_id, ' ')) AS branch_id,
       upper(rtrim(product_id, ' ')) AS product_id,
       date_diff('month', opened_at, TIMESTAMP '2024-04-18')::INTEGER AS months_open
FROM accounts
WHERE opened_at < '2023-05-01'
