-- Withdrawals beyond three a day and cash deposits beyond three a month.
WITH cash AS (
    SELECT *, 'DAILY_WITHDRAWAL_COUNT' AS reason, txn_ts::DATE AS period_start
    FROM txn_log WHERE upper(rtrim(txn_type, ' ')) = 'CW'
    UNION ALL
    SELECT *, 'MONTHLY_DEPOSIT_COUNT', date_trunc('month', txn_ts)::DATE
    FROM txn_log WHERE upper(rtrim(txn_type, ' ')) = 'CD'
)
SELECT txn_id, account_id, reason, period_start,
       row_number() OVER (PARTITION BY account_id, reason, period_start ORDER BY txn_ts, txn_id)
           AS seq_no
FROM cash
WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL
QUALIFY seq_no >= 4
