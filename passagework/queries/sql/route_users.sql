SELECT user_email,
    (coalesce(list_sum([unicode(c) FOR c IN regexp_extract_all(user_email, '(?s).')]), 0) % 5 + 1)::INT AS bucket,
    split_part(split_part(user_email, '@', 1), '.', 1) AS namespace,
    count(*) AS questions
FROM question_log WHERE user_email IS NOT NULL GROUP BY user_email
