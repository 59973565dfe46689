SELECT DISTINCT review_id,
    CASE WHEN review IS NULL THEN 'skipped' WHEN length(review) > 2000 THEN 'failed' ELSE 'ok' END AS outcome,
    CASE WHEN length(review) <= 2000 THEN md5(review) END AS reply
FROM reviews
