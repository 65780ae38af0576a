-- The standing searches of the log.
WITH txns AS (
    SELECT * REPLACE (upper(rtrim(branch_id, ' ')) AS branch_id,
                      upper(rtrim(txn_type, ' ')) AS txn_type)
    FROM txn_log
)
SELECT 'account_type_amount' AS search_name, * FROM txns
WHERE account_id = 101 AND txn_type = 'CW' AND amount = 2000
UNION ALL
SELECT 'type_only', * FROM txns WHERE txn_type = 'CQD'
