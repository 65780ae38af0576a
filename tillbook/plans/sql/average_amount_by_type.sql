-- Mean amount per type at branch BR1 on 4 April 2024, cut at four decimals.
SELECT upper(rtrim(txn_type, ' ')) AS txn_type, count(*) AS txn_count,
       (((sum(amount) * 10000)::HUGEINT // nullif(count(amount), 0))::DECIMAL(34, 0)
           * 0.0001)::DECIMAL(19, 4) AS average_amount
FROM txn_log
WHERE upper(rtrim(branch_id, ' ')) = 'BR1' AND txn_ts::DATE = '2024-04-04'
GROUP BY ALL
