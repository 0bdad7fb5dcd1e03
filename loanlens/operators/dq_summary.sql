-- One-line verdict of the quality run.
SELECT (SELECT count(*) FROM loan_book) AS rows_validated, 8 AS checks_run, issues,
       CASE WHEN issues = 0 THEN 'PASSED' ELSE 'FAILED' END AS verdict
FROM (SELECT count(*) FILTER (WHERE NOT passed) AS issues FROM validate_loan_book)
