-- Instalments falling due in each month, and what remains after it.
WITH units AS (
    SELECT date_trunc('month', coalesce(start_date, DATE '2024-04-18')) AS start, tenure_years,
           (principal::DECIMAL(38, 4) * 10000)::HUGEINT AS lent,
           (lent + lent * rate_pct * tenure_years // 100) // (12 * tenure_years) AS monthly,
           unnest(generate_series(1, 12 * tenure_years))::INTEGER AS k
    FROM loans
    WHERE tenure_years BETWEEN 1 AND 255 AND principal IS NOT NULL AND rate_pct IS NOT NULL
), months AS (
    SELECT (start + to_months(k))::DATE AS due_month, count(*) AS instalment_count,
           (sum(monthly)::DECIMAL(34, 0) * 0.0001)::DECIMAL(38, 4) AS amount_due,
           count(*) FILTER (k = 12 * tenure_years) AS loans_ending
    FROM units
    GROUP BY due_month
)
SELECT *, sum(amount_due) OVER (ORDER BY due_month DESC) - amount_due AS remaining_after
FROM months
