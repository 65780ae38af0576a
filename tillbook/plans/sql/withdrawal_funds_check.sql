-- Incoming withdrawals that the stored balance cannot cover.
SELECT DISTINCT entry_id, account_id, amount, cleared_balance,
       CASE WHEN cleared_balance >= amount THEN 'BELOW_MINIMUM'
            ELSE 'INSUFFICIENT_FUNDS' END AS reason,
       (1000 + amount - cleared_balance)::DECIMAL(38, 4) AS shortfall
FROM txn_feed JOIN accounts USING (account_id)
WHERE upper(rtrim(txn_type, ' ')) = 'CW' AND amount IS NOT NULL
  AND (cleared_balance IS NULL OR cleared_balance - amount < 1000)
