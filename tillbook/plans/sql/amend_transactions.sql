-- Each log row's amendments tried in turn.
WITH RECURSIVE requests AS (
    SELECT amendment_id, txn_id, new_amount, upper(rtrim(new_txn_type, ' ')) AS new_type,
           row_number() OVER (PARTITION BY txn_id ORDER BY amended_at, amendment_id) AS turn
    FROM (SELECT DISTINCT * FROM txn_amendments)
), walk AS (
    SELECT txn_id, 0::BIGINT AS turn, cheque_no IS NULL OR cheque_date IS NULL AS lacks_cheque,
           left(designation, 1) IN ('T', 't') AS by_teller, NULL::BIGINT AS amendment_id,
           NULL::VARCHAR AS reason, amount AS amount_before, amount AS amount_after,
           upper(rtrim(txn_type, ' ')) AS txn_type_after
    FROM txn_log LEFT JOIN bank_users USING (user_id)
    WHERE txn_id IN (SELECT txn_id FROM requests)
    UNION ALL
    SELECT txn_id, turn, lacks_cheque, by_teller, amendment_id, verdict, old_amount,
           CASE WHEN verdict IS NULL THEN asked_amount ELSE old_amount END,
           CASE WHEN verdict IS NULL THEN asked_type ELSE old_type END
    FROM (
        SELECT r.txn_id, r.turn, lacks_cheque, by_teller, r.amendment_id,
               w.amount_after AS old_amount, w.txn_type_after AS old_type,
               coalesce(new_amount, old_amount) AS asked_amount,
               coalesce(new_type, old_type) AS asked_type,
               CASE WHEN asked_type NOT IN ('CD', 'CW', 'CQD') THEN 'BAD_TYPE'
                    WHEN asked_amount < 0 THEN 'NEGATIVE_AMOUNT'
                    WHEN asked_type = 'CQD' AND lacks_cheque THEN 'CHEQUE_DETAILS'
                    WHEN by_teller AND abs(asked_amount - old_amount) * 10 > old_amount
                    THEN 'TELLER_LIMIT' END AS verdict
        FROM walk w JOIN requests r ON r.txn_id = w.txn_id AND r.turn = w.turn + 1
    )
)
SELECT amendment_id, r.txn_id,
       CASE WHEN w.txn_id IS NULL THEN 'UNKNOWN_TXN' ELSE reason END AS reason,
       amount_before, amount_after, txn_type_after
FROM requests r LEFT JOIN walk w USING (amendment_id)
