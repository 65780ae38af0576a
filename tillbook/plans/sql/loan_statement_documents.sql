-- The printed statement of every payable loan.
WITH units AS (
    SELECT loan_id, coalesce(start_date, DATE '2024-04-18') AS start,
           (principal::DECIMAL(38, 4) * 10000)::HUGEINT AS lent,
           lent + lent * rate_pct * tenure_years // 100 AS owed,
           owed // (12 * tenure_years) AS monthly,
           unnest(generate_series(1, 12 * tenure_years))::INTEGER AS k
    FROM loans
    WHERE tenure_years BETWEEN 1 AND 255 AND principal IS NOT NULL AND rate_pct IS NOT NULL
)
SELECT loan_id, (count(*) + 1)::INTEGER AS line_count,
       string_agg(concat_ws(repeat(' ', 10), k, strftime(start + to_months(k), '%b %d, %Y'),
                            round(monthly::DECIMAL(34, 0) * 0.0001, 2)), chr(10) ORDER BY k)
           || chr(10) || 'Total Amount : INR ' || round(owed::DECIMAL(34, 0) * 0.0001, 2)
           AS statement_text
FROM units
GROUP BY loan_id, owed
