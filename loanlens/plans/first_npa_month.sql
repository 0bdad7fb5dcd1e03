-- First month each loan turns non-performing, months it took and its DPD then.
SELECT loan_id, first_npa_month,
       ((CAST(left(first_npa_month, 4) AS INTEGER) - CAST(left(first_month, 4) AS INTEGER)) * 12
        + CAST(right(first_npa_month, 2) AS INTEGER) - CAST(right(first_month, 2) AS INTEGER))::INTEGER AS months_to_npa,
       dpd_at_entry
FROM (
    SELECT loan_id, min(year_month) AS first_month,
           min(year_month) FILTER (WHERE dpd >= 91) AS first_npa_month,
           arg_min(dpd, year_month) FILTER (WHERE dpd >= 91) AS dpd_at_entry
    FROM staged_history GROUP BY loan_id
)
WHERE first_npa_month IS NOT NULL
