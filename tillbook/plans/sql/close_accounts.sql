-- The outcome of each request to close an account.
SELECT DISTINCT change_id, c.account_id,
       CASE WHEN a.account_id IS NULL THEN 'UNKNOWN_ACCOUNT'
            WHEN a.uncleared_balance <> a.cleared_balance THEN 'CHEQUES_IN_TRANSIT'
            ELSE 'CLOSED' END AS outcome,
       (a.uncleared_balance - a.cleared_balance)::DECIMAL(38, 4) AS in_transit,
       CASE outcome WHEN 'CLOSED' THEN 'C' ELSE upper(rtrim(a.status, ' ')) END AS status_after
FROM account_changes c LEFT JOIN accounts a ON a.account_id = c.account_id
WHERE NOT is_opening AND upper(rtrim(c.status, ' ')) = 'C'
