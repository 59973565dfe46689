WITH
{annotated}
SELECT customer_id, review_date, review_id, review, firstname, lastname, order_count,
    product_name, entity_sentiment, followup, followup_reason
FROM (SELECT review_id FROM reviews) JOIN annotated USING (review_id) JOIN review_customers USING (customer_id)
