-- Loan ids delivered more than once, with their row counts.
SELECT loan_id, count(*) AS occurrences FROM loan_book GROUP BY loan_id HAVING count(*) >= 2
