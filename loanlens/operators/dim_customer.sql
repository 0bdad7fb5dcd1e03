-- One row per customer with attributes from the customer's lowest loan_id.
SELECT customer_id, arg_min(customer_name, loan_id) AS customer_name, arg_min(age, loan_id) AS age,
       arg_min(gender, loan_id) AS gender, arg_min(city, loan_id) AS city
FROM staged_book GROUP BY customer_id
