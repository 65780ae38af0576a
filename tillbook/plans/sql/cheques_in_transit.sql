-- Each account's open cheques against the gap between its two balances.
WITH waiting AS (
    SELECT * FROM txn_log t
    WHERE upper(rtrim(txn_type, ' ')) = 'CQD' AND amount >= 0 AND NOT EXISTS (
        SELECT 1 FROM cheque_clearings c
        WHERE c.txn_id = t.txn_id AND bounced NOTNULL AND cleared_at <= '2024-04-18 15:00:00')
)
SELECT account_id, count(txn_id) AS open_cheques,
       coalesce(sum(amount), 0)::DECIMAL(38, 4) AS open_amount, min(txn_ts) AS oldest_deposit_at,
       (uncleared_balance - cleared_balance)::DECIMAL(38, 4) AS in_transit,
       (in_transit - open_amount)::DECIMAL(38, 4) AS unexplained
FROM accounts LEFT JOIN waiting USING (account_id)
GROUP BY account_id, cleared_balance, uncleared_balance
HAVING open_cheques > 0 OR in_transit <> 0
