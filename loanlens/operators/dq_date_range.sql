-- Disbursement dates inside 2022-01-01 to 2023-12-31, with the earliest and latest.
SELECT 'V5' AS check_id, 'disbursement_in_range' AS rule, count(*) AS rows_checked,
       count(*) FILTER (WHERE disbursement_date < DATE '2022-01-01' OR disbursement_date > DATE '2023-12-31') AS violations,
       count(*) FILTER (WHERE disbursement_date < DATE '2022-01-01' OR disbursement_date > DATE '2023-12-31') = 0 AS passed,
       min(disbursement_date) AS earliest_date, max(disbursement_date) AS latest_date
FROM loan_book
