WITH beverages AS (SELECT coalesce(list(lower(product_name)), []) AS names FROM products WHERE category = 'beverages')
SELECT review_id,
    CASE WHEN review IS NOT NULL THEN len(list_filter(names, lambda n: contains(lowered, n))) > 0 END
        AS is_beverage_review,
    review
FROM (SELECT *, lower(review) AS lowered FROM reviews), beverages
