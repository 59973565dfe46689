WITH corpus AS (
    SELECT id AS passage_id, regexp_extract_all(lower(content), '[\p{L}\p{N}]+') AS tokens
    FROM passages WHERE content IS NOT NULL
),
totals AS (SELECT count(*) AS size, avg(len(tokens)) AS mean_length FROM corpus),
postings AS (
    SELECT passage_id, length, term, count(*) AS frequency, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT passage_id, len(tokens) AS length, unnest(tokens) AS term FROM corpus)
    GROUP BY passage_id, length, term
),
pairs AS (
    SELECT DISTINCT question_id, passage_id, question
    FROM judgments JOIN question_log USING (question_id) JOIN corpus USING (passage_id) WHERE question IS NOT NULL
),
pair_terms AS (
    SELECT DISTINCT question_id, passage_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS term
    FROM pairs
),
sums AS (
    SELECT question_id, passage_id, sum(
        ln(1 + (size - holders + 0.5) / (holders + 0.5))
        * 2.2 * frequency / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS total
    FROM pair_terms JOIN postings USING (passage_id, term), totals GROUP BY ALL
),
scored AS (SELECT *, coalesce(round(total, 6), 0) AS score FROM pairs LEFT JOIN sums USING (question_id, passage_id))
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, passage_id))::INT AS rank,
    passage_id, score
FROM scored QUALIFY rank <= 3
