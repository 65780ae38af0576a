-- Every month through April 2024 on the log with the feed and the amendments in it.
WITH changes AS (
    SELECT txn_id,
           last(new_amount ORDER BY amended_at, amendment_id)
               FILTER (new_amount IS NOT NULL) AS new_amount,
           last(new_txn_type ORDER BY amended_at, amendment_id)
               FILTER (new_txn_type IS NOT NULL) AS new_txn_type
    FROM txn_amendments
    GROUP BY txn_id
), both_logs AS (
    SELECT false AS is_final, account_id, txn_ts, txn_type, amount FROM txn_log
    UNION ALL
    SELECT true, account_id, txn_ts, coalesce(new_txn_type, txn_type), coalesce(new_amount, amount)
    FROM txn_log LEFT JOIN changes USING (txn_id)
    UNION ALL
    SELECT true, account_id, coalesce(txn_ts, submitted_at), txn_type, amount
    FROM (SELECT DISTINCT * FROM txn_feed)
), typed AS (
    SELECT *, upper(rtrim(txn_type, ' ')) AS code,
           CASE WHEN code IN ('CD', 'CQD') THEN amount WHEN code = 'CW' THEN -amount END AS signed
    FROM both_logs SEMI JOIN accounts USING (account_id)
    WHERE txn_ts < '2024-05-01'
), active AS (
    SELECT account_id, date_trunc('month', txn_ts)::DATE AS month_start,
           count(*) FILTER (is_final) AS txn_count,
           sum(amount) FILTER (is_final AND code = 'CD') AS cash_in,
           sum(amount) FILTER (is_final AND code = 'CW') AS cash_out,
           sum(amount) FILTER (is_final AND code = 'CQD') AS cheques_in,
           sum(signed) FILTER (is_final) AS net,
           sum(signed) FILTER (NOT is_final) AS stored_net
    FROM typed
    GROUP BY ALL
), months AS (
    SELECT account_id,
           unnest(generate_series(min(month_start), DATE '2024-04-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM active
    GROUP BY account_id
)
SELECT account_id, month_start, coalesce(txn_count, 0) AS txn_count,
       coalesce(cash_in, 0) AS cash_in, coalesce(cash_out, 0) AS cash_out,
       coalesce(cheques_in, 0) AS cheques_in,
       coalesce(sum(net) OVER so_far, 0) - coalesce(net, 0) AS opening_balance,
       coalesce(sum(net) OVER so_far, 0) AS closing_balance,
       CASE WHEN month_start < '2024-04-01'
            THEN closing_balance - coalesce(sum(stored_net) OVER so_far, 0) END AS restated_by
FROM months LEFT JOIN active USING (account_id, month_start)
WINDOW so_far AS (PARTITION BY account_id ORDER BY month_start)
