FROM $customer_rows ORDER BY customer_id LIMIT 5
