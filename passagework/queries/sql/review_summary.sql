WITH
{annotated}
SELECT CASE grouping(product_name, entity_sentiment) WHEN 0 THEN 'sentiment' WHEN 1 THEN 'product' ELSE 'total' END
        AS level,
    product_name, entity_sentiment, count(*) AS reviews, count(*) FILTER (followup = 'Y') AS followups,
    count(DISTINCT customer_id) AS customers
FROM annotated SEMI JOIN review_customers USING (customer_id)
GROUP BY ROLLUP (product_name, entity_sentiment)
