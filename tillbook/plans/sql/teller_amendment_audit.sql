-- Tellers' transactions whose amount the amendments move by more than a tenth in all.
WITH latest AS (
    SELECT txn_id, count(DISTINCT amendment_id) AS amendment_count,
           any_value(new_amount ORDER BY amended_at DESC, amendment_id DESC) AS new_amount
    FROM txn_amendments
    GROUP BY txn_id
)
SELECT txn_id, account_id, user_id, amount AS old_amount, new_amount, amendment_count
FROM txn_log JOIN latest USING (txn_id) JOIN bank_users USING (user_id)
WHERE left(designation, 1) IN ('T', 't') AND abs(new_amount - amount) * 10 > abs(amount)
