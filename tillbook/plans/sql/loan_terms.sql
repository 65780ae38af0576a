-- Simple interest and the monthly instalment, worked in whole ten-thousandths.
WITH units AS (
    SELECT loan_id, (principal::DECIMAL(38, 4) * 10000)::HUGEINT AS lent,
           lent * rate_pct * tenure_years // 100 AS earned, 12 * tenure_years::BIGINT AS months
    FROM loans
)
SELECT loan_id, (earned::DECIMAL(34, 0) * 0.0001)::DECIMAL(38, 4) AS interest,
       ((lent + earned)::DECIMAL(34, 0) * 0.0001)::DECIMAL(38, 4) AS total_amount,
       months AS instalment_count,
       (CASE WHEN months > 0 THEN (lent + earned) // months END::DECIMAL(34, 0)
           * 0.0001)::DECIMAL(38, 4) AS instalment
FROM units
