-- Balances after each amended row is reversed and posted again in its corrected form.
WITH latest AS (
    SELECT txn_id,
           any_value(new_amount ORDER BY amended_at DESC, amendment_id DESC) AS last_amount,
           any_value(new_txn_type ORDER BY amended_at DESC, amendment_id DESC) AS last_type
    FROM txn_amendments
    GROUP BY txn_id
), postings AS (
    SELECT txn_id, account_id, txn_type, -amount AS amount FROM txn_log JOIN latest USING (txn_id)
    UNION ALL
    SELECT txn_id, account_id, coalesce(last_type, txn_type), coalesce(last_amount, amount)
    FROM txn_log JOIN latest USING (txn_id)
)
SELECT account_id, count(DISTINCT txn_id) AS amended_txns,
       coalesce(sum(CASE upper(rtrim(txn_type, ' '))
                    WHEN 'CD' THEN amount WHEN 'CQD' THEN amount WHEN 'CW' THEN -amount END),
                0) AS adjustment,
       a.cleared_balance + adjustment AS cleared_balance,
       a.uncleared_balance + adjustment AS uncleared_balance
FROM postings JOIN accounts a USING (account_id)
GROUP BY account_id, a.cleared_balance, a.uncleared_balance
