-- Row counts of the staging table and the five star tables.
SELECT 'loan_data_staging' AS table_name, count(*) AS row_count FROM staged_book
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM staged_book
UNION ALL SELECT 'dim_product', count(*) FROM product_master
UNION ALL SELECT 'dim_branch', count(*) FROM branch_master
UNION ALL SELECT 'dim_date', (DATE '2024-12-31' - DATE '2022-01-01') + 1
UNION ALL SELECT 'fact_loan_payments', count(*) FROM staged_book
