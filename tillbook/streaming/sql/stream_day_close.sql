-- Each branch's days, split at a cut-off 24 hours after the midnight that ends them.
WITH entries AS (
    SELECT upper(rtrim(branch_id, ' ')) AS branch_id,
           coalesce(txn_ts, submitted_at)::DATE AS txn_date,
           txn_date + INTERVAL 48 HOURS AS cut_off, submitted_at >= cut_off AS late,
           CASE upper(rtrim(txn_type, ' ')) WHEN 'CD' THEN amount WHEN 'CW' THEN -amount END AS cash
    FROM (SELECT DISTINCT * FROM txn_feed WHERE branch_id IS NOT NULL)
)
SELECT branch_id, txn_date, (SELECT max(submitted_at) FROM txn_feed) >= cut_off AS closed,
       count(*) FILTER (NOT late) AS txn_count,
       coalesce(sum(cash) FILTER (NOT late), 0) AS net_cash,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(cash) FILTER (late), 0) AS late_net_cash
FROM entries
GROUP BY branch_id, txn_date, cut_off
