-- The last three days' transactions by home branch, in regions with more than 100.
WITH counts AS (
    SELECT upper(rtrim(b.branch_id, ' ')) AS branch_id, region_id, region_name,
           count(*) AS txn_count
    FROM txn_log JOIN accounts a USING (account_id)
    JOIN branches b ON upper(rtrim(b.branch_id, ' ')) = upper(rtrim(a.branch_id, ' '))
    JOIN regions USING (region_id)
    WHERE txn_ts >= '2024-04-15 15:00:00'
    GROUP BY ALL
)
SELECT *, (sum(txn_count) OVER (PARTITION BY region_id))::BIGINT AS region_txn_count,
       txn_count > 100 AS busy_branch
FROM counts
QUALIFY region_txn_count > 100
