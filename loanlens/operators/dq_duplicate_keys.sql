-- Occurrences of a loan_id beyond its first in the raw extract.
SELECT 'V2' AS check_id, 'duplicate_loan_id' AS rule, count(*) AS rows_checked,
       count(*) - count(DISTINCT loan_id) AS violations, count(*) - count(DISTINCT loan_id) = 0 AS passed
FROM loan_book
