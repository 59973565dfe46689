WITH
{annotated}
SELECT review_id, review, product_name, entity_sentiment, followup, followup_reason
FROM annotated ORDER BY review_id LIMIT 10
