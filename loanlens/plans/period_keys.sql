-- Period labels and integer keys of each staged loan's due date.
SELECT loan_id, due_date, strftime(due_date, '%Y-%m') AS year_month,
       year(due_date)::VARCHAR || '-Q' || quarter(due_date)::VARCHAR AS year_quarter,
       (year(due_date) * 100 + month(due_date))::INTEGER AS yyyymm,
       (year(due_date) * 10000 + month(due_date) * 100 + day(due_date))::INTEGER AS date_id
FROM staged_book
