-- Activity per account once the whole log has been streamed.
SELECT account_id, holder_name, count(*) AS txn_count, max(txn_ts) AS last_txn_at,
       coalesce(sum(CASE upper(rtrim(txn_type, ' '))
                    WHEN 'CD' THEN amount WHEN 'CQD' THEN amount WHEN 'CW' THEN -amount END),
                0) AS net_amount
FROM accounts JOIN txn_log USING (account_id)
GROUP BY ALL
