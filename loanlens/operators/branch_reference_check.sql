-- Keyed (branch_id, branch_name) pairs that are unknown or misnamed.
SELECT * FROM (
    SELECT l.branch_id, l.branch_name,
           CASE WHEN m.branch_id IS NULL THEN 'unknown_branch' WHEN l.branch_name IS NULL THEN 'name_missing'
                WHEN l.branch_name <> m.branch_name THEN 'name_mismatch' END AS issue,
           count(*) AS row_count
    FROM loan_book l LEFT JOIN branch_master m ON l.branch_id = m.branch_id
    GROUP BY 1, 2, 3
) WHERE issue IS NOT NULL
