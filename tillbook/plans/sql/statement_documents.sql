-- The printed lines of every account's statement for March 2024.
WITH txns AS (
    SELECT *, coalesce(upper(rtrim(txn_type, ' ')), '') AS kind,
           row_number() OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id) AS k
    FROM txn_log SEMI JOIN accounts USING (account_id)
    WHERE txn_ts >= '2024-03-01' AND txn_ts < '2024-04-01'
), counts AS (
    SELECT account_id, count(k) AS n,
           [n, count(*) FILTER (kind = 'CD'), count(*) FILTER (kind = 'CW'),
            count(*) FILTER (kind = 'CQD')] AS figures
    FROM accounts LEFT JOIN txns USING (account_id)
    GROUP BY account_id
)
SELECT account_id, unnest([1, 2, 3])::BIGINT AS line_no, unnest([
    concat('Product Name : ', upper(rtrim(product_id, ' '))),
    concat('Account No : ', account_id, repeat(' ', 30), 'Branch : ', upper(rtrim(branch_id, ' '))),
    concat('Customer Name : ', holder_name, repeat(' ', 26), 'Cleared balance : ',
           round(cleared_balance, 2), ' INR')]) AS line_text
FROM accounts
UNION ALL
SELECT account_id, k + 3,
       concat(k, repeat(' ', 5), strftime(txn_ts, '%b %d, %Y'), repeat(' ', 5), kind,
              repeat(' ', 7 + greatest(3 - length(kind), 0)), coalesce(cheque_no, 0),
              repeat(' ', 8), round(amount, 2))
FROM txns
UNION ALL
SELECT account_id, n + unnest([4, 5, 6, 7]),
       rpad('Total Number of '
                || unnest(['Transactions', 'Cash Deposits', 'Cash Withdrawals', 'Cheque Deposits'])
                || ' :', 35, ' ') || unnest(figures)
FROM counts
