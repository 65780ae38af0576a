-- Every version of each account, with its period of validity.
WITH changes AS (
    SELECT * EXCLUDE (change_id)
             REPLACE (coalesce(opened_at, CASE WHEN is_opening THEN changed_at END) AS opened_at),
           row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM account_changes WHERE account_id IS NOT NULL)
), starts AS (
    SELECT *, true AS is_opening, 0 AS turn FROM accounts
    UNION ALL BY NAME
    (SELECT * FROM changes ANTI JOIN accounts USING (account_id) WHERE is_opening
     QUALIFY turn = min(turn) OVER (PARTITION BY account_id))
), events AS (
    SELECT * FROM starts
    UNION ALL BY NAME
    SELECT c.* FROM changes c JOIN starts s ON s.account_id = c.account_id AND c.turn > s.turn
    WHERE NOT c.is_opening
), states AS (
    SELECT account_id, turn, changed_at, {
        holder_name: last_value(holder_name IGNORE NULLS) OVER so_far,
        address: last_value(address IGNORE NULLS) OVER so_far,
        branch_id: upper(rtrim(last_value(branch_id IGNORE NULLS) OVER so_far, ' ')),
        product_id: upper(rtrim(last_value(product_id IGNORE NULLS) OVER so_far, ' ')),
        opened_at: last_value(opened_at IGNORE NULLS) OVER so_far,
        cleared_balance: last_value(cleared_balance IGNORE NULLS) OVER so_far,
        uncleared_balance: last_value(uncleared_balance IGNORE NULLS) OVER so_far,
        status: upper(rtrim(last_value(status IGNORE NULLS) OVER so_far, ' '))} AS state
    FROM events WINDOW so_far AS (PARTITION BY account_id ORDER BY turn)
), versions AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY turn)
)
SELECT account_id, row_number() OVER in_turn AS version, changed_at AS valid_from,
       lead(changed_at) OVER in_turn AS valid_to, state.*
FROM versions WINDOW in_turn AS (PARTITION BY account_id ORDER BY turn)
