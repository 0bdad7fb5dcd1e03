-- Branch totals rolled up to region with a rank of the unrounded efficiency.
SELECT region, branch_count, total_loans, collected_loans, delinquent_loans,
       ((2 * cents + 100) // 200)::DOUBLE AS total_exposure,
       (sign(paid) * ((2 * abs(paid) + 100) // 200))::DOUBLE AS total_collected,
       ((20000 * collected_loans::HUGEINT + total_loans) // (2 * total_loans::HUGEINT))::DOUBLE / 100 AS region_collection_efficiency_pct,
       ((20000 * delinquent_loans::HUGEINT + total_loans) // (2 * total_loans::HUGEINT))::DOUBLE / 100 AS region_par_pct,
       (rank() OVER (ORDER BY collected_loans::DOUBLE / total_loans DESC))::INTEGER AS region_rank
FROM (
    SELECT m.region, count(DISTINCT b.branch_id) AS branch_count, count(*) AS total_loans,
           count(*) FILTER (WHERE b.amount_paid > 0) AS collected_loans,
           count(*) FILTER (WHERE b.dpd > 0) AS delinquent_loans,
           sum(round(b.loan_amount * 100)::HUGEINT) AS cents,
           sum(round(b.amount_paid * 100)::HUGEINT) AS paid
    FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
    GROUP BY m.region
)
