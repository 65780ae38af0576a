-- Transactions away from the home branch but inside its region.
WITH places AS (SELECT upper(rtrim(branch_id, ' ')) AS code, region_id FROM branches)
SELECT t.* REPLACE (here.code AS branch_id, upper(rtrim(txn_type, ' ')) AS txn_type),
       home.code AS home_branch_id, holder_name
FROM txn_log t JOIN accounts a ON a.account_id = t.account_id
JOIN places here ON here.code = upper(rtrim(t.branch_id, ' '))
JOIN places home ON home.code = upper(rtrim(a.branch_id, ' '))
WHERE here.code <> home.code AND here.region_id = home.region_id
