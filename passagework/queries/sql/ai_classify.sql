SELECT review_id,
    CASE list_has_any(regexp_extract_all(lower(review), '[\p{L}\p{N}]+'), ['urgent', 'refund', 'sick'])
        WHEN true THEN 'urgent' WHEN false THEN 'not urgent'
    END AS label
FROM reviews
