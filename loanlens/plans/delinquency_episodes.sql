-- Runs of consecutive observed months with DPD above 0: a run's months share the number of months seen minus late months seen.
SELECT loan_id, min(year_month) AS start_month, max(year_month) AS end_month, count(*) AS observed_months,
       max(dpd) AS peak_dpd, max(dpd) >= 91 AS reached_npa,
       CASE WHEN max(year_month) < any_value(last_month) THEN 'Cured' ELSE 'Open' END AS outcome
FROM (
    SELECT loan_id, year_month, dpd, last_month, seen - row_number() OVER (PARTITION BY loan_id ORDER BY year_month) AS run
    FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY year_month) AS seen,
               max(year_month) OVER (PARTITION BY loan_id) AS last_month
        FROM staged_history
    )
    WHERE dpd > 0
)
GROUP BY loan_id, run
