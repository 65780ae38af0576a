-- Every account's balances after the whole feed is posted unchecked.
SELECT account_id, count(entry_id) AS entry_count,
       coalesce(sum(CASE upper(rtrim(txn_type, ' '))
                    WHEN 'CD' THEN amount WHEN 'CQD' THEN amount WHEN 'CW' THEN -amount END),
                0) AS net_amount,
       a.cleared_balance + net_amount AS cleared_balance,
       a.uncleared_balance + net_amount AS uncleared_balance
FROM accounts a LEFT JOIN (SELECT DISTINCT * FROM txn_feed) USING (account_id)
GROUP BY account_id, a.cleared_balance, a.uncleared_balance
