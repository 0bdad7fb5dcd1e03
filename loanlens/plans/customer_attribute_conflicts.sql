-- Customers whose staged loans disagree on name, age, gender or city.
SELECT * FROM (
    SELECT customer_id, count(*) AS loan_count, count(DISTINCT customer_name) AS distinct_names,
           count(DISTINCT age) AS distinct_ages, count(DISTINCT gender) AS distinct_genders, count(DISTINCT city) AS distinct_cities
    FROM staged_book GROUP BY customer_id
)
WHERE distinct_names > 1 OR distinct_ages > 1 OR distinct_genders > 1 OR distinct_cities > 1
