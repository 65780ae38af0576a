-- What pairs of branches owe each other per month.
WITH places AS (
    SELECT upper(rtrim(branch_id, ' ')) AS code, region_id FROM branches
), debts AS (
    SELECT txn_ts, amount, upper(rtrim(txn_type, ' ')) AS kind,
           CASE kind WHEN 'CW' THEN home.code ELSE here.code END AS debtor,
           CASE kind WHEN 'CW' THEN here.code ELSE home.code END AS creditor,
           here.region_id = home.region_id AS same_region
    FROM txn_log t JOIN accounts a USING (account_id)
    JOIN places here ON here.code = upper(rtrim(t.branch_id, ' '))
    JOIN places home ON home.code = upper(rtrim(a.branch_id, ' '))
    WHERE kind IN ('CD', 'CW', 'CQD') AND txn_ts IS NOT NULL AND amount IS NOT NULL
)
SELECT date_trunc('month', txn_ts)::DATE AS month_start, least(debtor, creditor) AS branch_a,
       greatest(debtor, creditor) AS branch_b, count(*) AS txn_count,
       sum(CASE WHEN debtor < creditor THEN amount ELSE -amount END) AS a_owes_b, same_region
FROM debts
WHERE debtor <> creditor
GROUP BY ALL
