-- The customers with NaN as null.
SELECT * REPLACE (if(isnan(income), NULL, income) AS income) FROM mall_customers
