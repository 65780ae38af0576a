-- The printed lines of every account's complete statement for March 2024.
WITH running AS (
    SELECT *, sum(CASE WHEN kind IN ('CD', 'CQD') THEN 1 WHEN kind = 'CW' THEN -1 ELSE 0 END
                  * coalesce(amount, 0))
                  OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS balance,
           count(*) FILTER (txn_ts >= '2024-03-01')
                  OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS k
    FROM (SELECT *, coalesce(upper(rtrim(txn_type, ' ')), '') AS kind FROM txn_log)
    WHERE txn_ts < '2024-04-01'
), figures AS (
    SELECT account_id,
           list(concat(k, repeat(' ', 5), strftime(txn_ts, '%b %d, %Y'), repeat(' ', 5), kind,
                       repeat(' ', 7 + greatest(3 - length(kind), 0)), coalesce(cheque_no, 0),
                       repeat(' ', 8), round(amount, 2), repeat(' ', 8), round(balance, 2))
                ORDER BY k) FILTER (k > 0) AS body,
           [count(*) FILTER (k > 0), count(*) FILTER (k > 0 AND kind = 'CD'),
            count(*) FILTER (k > 0 AND kind = 'CW'), count(*) FILTER (k > 0 AND kind = 'CQD')] AS n,
           list(DISTINCT txn_ts::DATE) FILTER (k > 0 AND balance < 1000) AS low_days,
           last(balance ORDER BY txn_ts, txn_id) AS closing
    FROM running GROUP BY account_id
), statements AS (
    SELECT account_id, list_concat(
        [concat('Product Name : ', upper(rtrim(product_id, ' '))),
         concat('Account No : ', account_id, repeat(' ', 30), 'Branch : ',
                upper(rtrim(branch_id, ' '))),
         concat('Customer Name : ', holder_name, repeat(' ', 26), 'Cleared balance : ',
                round(cleared_balance, 2), ' INR')],
        body,
        [rpad('Total Number of ' || what || ' :', 35, ' ') || coalesce(n[i], 0)
         FOR what, i IN ['Transactions', 'Cash Deposits', 'Cash Withdrawals', 'Cheque Deposits']],
        ['Dates when the Balance dropped below the Minimum Balance for the Product:'],
        [strftime(day, '%b %d, %Y') FOR day IN list_sort(low_days)
         IF upper(rtrim(product_id, ' ')) = 'SB'],
        ['Closing Balance :' || round(coalesce(closing, 0), 2)]) AS lines
    FROM accounts LEFT JOIN figures USING (account_id)
)
SELECT account_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM statements
