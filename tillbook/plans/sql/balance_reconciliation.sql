-- Accounts whose stored balances differ from the sum of their log rows.
SELECT account_id, count(txn_id) AS txn_count,
       coalesce(sum(CASE upper(rtrim(txn_type, ' '))
                    WHEN 'CD' THEN amount WHEN 'CQD' THEN amount WHEN 'CW' THEN -amount END),
                0) AS log_balance,
       cleared_balance - log_balance AS cleared_gap,
       uncleared_balance - log_balance AS uncleared_gap,
       CASE WHEN cleared_gap IS NULL OR uncleared_gap IS NULL THEN 'MISSING_BALANCE'
            WHEN uncleared_gap = 0 AND cleared_gap < 0 THEN 'IN_TRANSIT'
            ELSE 'MISMATCH' END AS finding
FROM accounts LEFT JOIN txn_log USING (account_id)
GROUP BY account_id, cleared_balance, uncleared_balance
HAVING (cleared_gap = 0 AND uncleared_gap = 0) IS NOT TRUE
