SELECT review_id,
    nullif(regexp_extract(review, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'), '') AS email,
    nullif(regexp_extract(review, '(?:^|[^0-9])([0-9]{3}-[0-9]{3}-[0-9]{4})(?:[^0-9]|$)', 1), '') AS phone,
    nullif(regexp_extract(review, 'ORD-[0-9]+'), '') AS order_number
FROM reviews
