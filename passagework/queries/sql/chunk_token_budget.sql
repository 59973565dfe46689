SELECT pdf_name, count(*) AS chunks, sum(tokens)::BIGINT AS total_tokens, max(tokens) AS max_tokens,
    count(*) FILTER (tokens > 500) AS over_budget, max(tokens) <= 500 AS fits
FROM (SELECT pdf_name, len(regexp_extract_all(coalesce(content, ''), '[\p{L}\p{N}]+')) AS tokens FROM passages)
GROUP BY pdf_name
