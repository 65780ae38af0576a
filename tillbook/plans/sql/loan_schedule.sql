-- Every loan's dated instalments, worked in whole ten-thousandths.
WITH units AS (
    SELECT loan_id, coalesce(start_date, DATE '2024-04-18') AS start,
           (principal::DECIMAL(38, 4) * 10000)::HUGEINT AS lent,
           (lent + lent * rate_pct * tenure_years // 100) // (12 * tenure_years) AS monthly,
           unnest(generate_series(1, 12 * tenure_years))::INTEGER AS month_no
    FROM loans
    WHERE tenure_years BETWEEN 1 AND 255
)
SELECT loan_id, month_no, (start + to_months(month_no))::DATE AS due_date,
       (monthly::DECIMAL(34, 0) * 0.0001)::DECIMAL(38, 4) AS instalment
FROM units
