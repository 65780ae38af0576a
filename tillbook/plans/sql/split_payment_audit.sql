-- Amounts of one account, type and day that pass 50,000 only together.
SELECT account_id, txn_ts::DATE AS txn_date, upper(rtrim(txn_type, ' ')) AS txn_type,
       count(*) AS part_count, max(amount) AS largest_part, sum(amount) AS total_amount
FROM txn_log t
WHERE upper(rtrim(t.txn_type, ' ')) IN ('CD', 'CW', 'CQD') AND amount > 0 AND amount <= 50000
  AND account_id IS NOT NULL AND txn_ts IS NOT NULL
GROUP BY ALL
HAVING total_amount > 50000
