-- Log rows that the amendments change, before and after.
WITH latest AS (
    SELECT txn_id, count(DISTINCT amendment_id) AS amendment_count,
           any_value(new_amount ORDER BY amended_at DESC, amendment_id DESC) AS last_amount,
           any_value(new_txn_type ORDER BY amended_at DESC, amendment_id DESC) AS last_type
    FROM txn_amendments
    GROUP BY txn_id
)
SELECT txn_id, account_id, amount AS old_amount, coalesce(last_amount, amount) AS new_amount,
       upper(rtrim(txn_type, ' ')) AS old_txn_type,
       upper(rtrim(coalesce(last_type, txn_type), ' ')) AS new_txn_type, amendment_count
FROM txn_log JOIN latest USING (txn_id)
WHERE (old_amount IS DISTINCT FROM new_amount) OR (old_txn_type IS DISTINCT FROM new_txn_type)
