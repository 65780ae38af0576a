-- Accounts grouped through chains of shared names and addresses.
WITH RECURSIVE stars AS (
    SELECT account_id AS a, min(account_id) OVER (PARTITION BY holder_name) AS b
    FROM accounts WHERE trim(holder_name, ' ') <> ''
    UNION
    SELECT account_id, min(account_id) OVER (PARTITION BY address)
    FROM accounts WHERE trim(address, ' ') <> ''
), links AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
), reached (account_id, origin) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT b, origin FROM reached JOIN links ON a = account_id WHERE origin < b
), grouped AS (
    SELECT account_id, min(origin) AS group_id FROM reached GROUP BY account_id
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(cleared_balance) OVER (PARTITION BY group_id), 0) AS group_cleared
FROM grouped JOIN accounts USING (account_id)
