-- Products with surrogate id and risk category.
SELECT product_id, product_type, risk_category FROM product_master
