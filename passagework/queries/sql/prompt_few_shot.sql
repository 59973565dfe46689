WITH texts AS (SELECT DISTINCT review_id, review, hand_label FROM reviews),
candidates AS (
    SELECT *, list_position(['NEGATIVE', 'POSITIVE', 'NEUTRAL'], hand_label) AS place FROM texts
    WHERE review IS NOT NULL AND hand_label IN ('NEGATIVE', 'POSITIVE', 'NEUTRAL')
    QUALIFY row_number() OVER (PARTITION BY hand_label ORDER BY review_id) <= 2
),
chosen AS (
    SELECT t.review_id, place,
        arg_min('[Review]: "' || c.review || E'"\n[Sentiment]: ' || c.hand_label || E'\n###\n', c.review_id) AS example
    FROM texts t JOIN candidates c ON c.review_id <> t.review_id GROUP BY ALL
),
shown AS (SELECT review_id, string_agg(example, '' ORDER BY place) AS examples FROM chosen GROUP BY review_id)
SELECT review_id,
    E'For each review, describe its sentiment:\n[Review]: ' || review AS zero_shot_prompt,
    E'For each review, describe its sentiment:\n' || coalesce(examples, '') || '[Review]: ' || review
        || E'\n[Sentiment]:' AS few_shot_prompt
FROM texts LEFT JOIN shown USING (review_id)
