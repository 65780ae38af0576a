-- The account master after all openings and updates.
WITH changes AS (
    SELECT * EXCLUDE (change_id, changed_at)
             REPLACE (coalesce(opened_at, CASE WHEN is_opening THEN changed_at END) AS opened_at),
           row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM account_changes WHERE account_id IS NOT NULL)
), starts AS (
    SELECT *, true AS is_opening, 0 AS turn FROM accounts
    UNION ALL BY NAME
    (SELECT * FROM changes ANTI JOIN accounts USING (account_id) WHERE is_opening
     QUALIFY turn = min(turn) OVER (PARTITION BY account_id))
), versions AS (
    SELECT * FROM starts
    UNION ALL BY NAME
    SELECT c.* FROM changes c JOIN starts s ON s.account_id = c.account_id AND c.turn > s.turn
    WHERE NOT c.is_opening
)
SELECT account_id,
       any_value(holder_name ORDER BY turn DESC) AS holder_name,
       any_value(address ORDER BY turn DESC) AS address,
       upper(rtrim(any_value(branch_id ORDER BY turn DESC), ' ')) AS branch_id,
       upper(rtrim(any_value(product_id ORDER BY turn DESC), ' ')) AS product_id,
       any_value(opened_at ORDER BY turn DESC) AS opened_at,
       any_value(cleared_balance ORDER BY turn DESC) AS cleared_balance,
       any_value(uncleared_balance ORDER BY turn DESC) AS uncleared_balance,
       upper(rtrim(any_value(status ORDER BY turn DESC), ' ')) AS status,
       min(turn) > 0 AS inserted, count(*) - 1 AS update_count
FROM versions
GROUP BY account_id
