-- Both penalties for March 2024, and the balances after them.
WITH days AS (
    SELECT account_id, count(*) AS txns,
           round(sum(amount) FILTER (upper(rtrim(txn_type, ' ')) = 'CW'), 2) AS withdrawn
    FROM txn_log
    WHERE txn_ts >= '2024-03-01' AND txn_ts < '2024-04-01'
    GROUP BY account_id, txn_ts::DATE
), owed AS (
    SELECT account_id, (50 * greatest(sum(txns) - 5, 0))::DECIMAL(38, 4) AS activity_fee,
           coalesce(sum(round((withdrawn - 50000) * 0.01, 2)) FILTER (withdrawn > 50000),
                    0)::DECIMAL(38, 4) AS withdrawal_fee
    FROM days
    GROUP BY account_id
)
SELECT account_id, activity_fee, withdrawal_fee,
       cleared_balance - activity_fee - withdrawal_fee AS cleared_balance,
       uncleared_balance - activity_fee - withdrawal_fee AS uncleared_balance
FROM owed JOIN accounts USING (account_id)
WHERE activity_fee + withdrawal_fee > 0
