-- Accounts that used every transaction type in the last ten days.
WITH txns AS (
    SELECT account_id, upper(rtrim(txn_type, ' ')) AS kind, amount
    FROM txn_log
    WHERE txn_ts >= '2024-04-08 15:00:00'
), flagged AS (
    SELECT account_id, holder_name, sum(amount) AS total_amount,
           list_has_all(list(kind), (SELECT list(DISTINCT kind) FROM txns)) AS all_seen_types,
           list_has_all(list(kind), ['CD', 'CW', 'CQD']) AS all_three_types
    FROM txns JOIN accounts USING (account_id)
    GROUP BY account_id, holder_name
)
SELECT * FROM flagged WHERE all_seen_types OR all_three_types
