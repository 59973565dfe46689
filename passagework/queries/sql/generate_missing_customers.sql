SELECT DISTINCT customer_id, 'Sample' AS firstname, 'No. ' || customer_id AS lastname,
    ((customer_id % 199 + 199) % 199 + 1)::INT AS order_count
FROM reviews ANTI JOIN review_customers USING (customer_id) WHERE customer_id IS NOT NULL
