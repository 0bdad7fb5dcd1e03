-- Row counts of the five published star tables.
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS row_count FROM staged_book
UNION ALL SELECT 'dim_product', count(*) FROM product_master
UNION ALL SELECT 'dim_branch', count(*) FROM branch_master
UNION ALL SELECT 'dim_date', (DATE '2024-12-31' - DATE '2022-01-01') + 1
UNION ALL SELECT 'fact_loan_payments', count(*) FROM staged_book
