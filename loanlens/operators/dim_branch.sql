-- Branches with region.
SELECT branch_id, branch_name, region FROM branch_master
