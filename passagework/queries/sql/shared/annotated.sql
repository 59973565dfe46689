-- Each distinct review with the offline model's annotation, and the category of the product that it names.
distinct_reviews AS (SELECT DISTINCT review_id, review_date, customer_id, review FROM reviews),
first_products AS (
    SELECT review_id, product_name, category
    FROM (SELECT review_id, lower(review) AS lowered FROM distinct_reviews)
    JOIN (SELECT *, lower(product_name) AS needle FROM products) ON contains(lowered, needle)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY strpos(lowered, needle), -length(needle), product_id) = 1
),
verdict_words AS (
    SELECT *, regexp_extract_all(lower(review), '[\p{L}\p{N}]+') AS tokens,
        list_filter(tokens, lambda t: t IN ('great', 'tasty', 'fresh', 'perfect', 'love')) AS good,
        list_filter(tokens, lambda t: t IN ('stale', 'broken', 'awful', 'late', 'leaking')) AS bad
    FROM distinct_reviews
),
annotated AS (
    SELECT review_id, review_date, customer_id, review, product_name, category,
        ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][sign(len(good) - len(bad)) + 2] AS entity_sentiment,
        CASE WHEN len(bad) > len(good) THEN 'Y' WHEN review IS NOT NULL THEN 'N' END AS followup,
        CASE WHEN len(bad) > len(good) THEN bad[1] END AS followup_reason
    FROM verdict_words LEFT JOIN first_products USING (review_id)
)
