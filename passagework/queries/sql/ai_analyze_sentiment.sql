WITH counted AS (
    SELECT review_id, regexp_extract_all(lower(review), '[\p{L}\p{N}]+') AS tokens,
        len(list_filter(tokens, lambda t: t IN ('great', 'tasty', 'fresh', 'perfect', 'love'))) AS good,
        len(list_filter(tokens, lambda t: t IN ('stale', 'broken', 'awful', 'late', 'leaking'))) AS bad
    FROM reviews
)
SELECT review_id, ['negative', 'neutral', 'positive'][sign(good - bad) + 2] AS sentiment FROM counted
