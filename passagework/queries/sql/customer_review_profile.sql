WITH
{annotated},
worst AS (
    SELECT customer_id, product_name AS worst_product FROM annotated
    WHERE followup = 'Y' AND product_name IS NOT NULL GROUP BY customer_id, product_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_name) = 1
)
SELECT customer_id, order_count, count(review_id) AS reviews, count(*) FILTER (followup = 'Y') AS followups,
    max(review_date) AS last_review_date, worst_product
FROM review_customers LEFT JOIN annotated USING (customer_id) LEFT JOIN worst USING (customer_id)
GROUP BY customer_id, order_count, worst_product
