-- Figures over each account's 31 end-of-day balances of March 2024.
WITH days AS (
    SELECT account_id, product_id, DATE '2024-03-01' + unnest(range(31))::INTEGER AS day
    FROM accounts
), balances AS (
    SELECT d.account_id, count(txn_id) > 0 AND upper(rtrim(product_id, ' ')) = 'SB' AS bound,
           coalesce(sum(CASE upper(rtrim(txn_type, ' '))
                        WHEN 'CD' THEN amount WHEN 'CQD' THEN amount WHEN 'CW' THEN -amount END),
                    0) AS balance
    FROM days d LEFT JOIN txn_log t ON t.account_id = d.account_id AND t.txn_ts::DATE <= d.day
    GROUP BY d.account_id, product_id, day
)
SELECT account_id,
       (((sum(balance) * 10000)::HUGEINT // 31)::DECIMAL(34, 0) * 0.0001)::DECIMAL(38, 4)
           AS average_balance,
       min(balance) AS lowest_balance,
       (count(*) FILTER (bound AND balance < 1000))::INTEGER AS days_below_minimum
FROM balances
GROUP BY account_id
