-- Transition count and exposure per later month and movement type.
SELECT year_month, movement_type, count(*) AS loan_count,
       (sign(sum(round(loan_amount * 100)::HUGEINT)) * ((2 * abs(sum(round(loan_amount * 100)::HUGEINT)) + 100) // 200))::DOUBLE AS total_exposure
FROM transitions GROUP BY year_month, movement_type
