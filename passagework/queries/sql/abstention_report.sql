WITH answers AS (
    SELECT endpoint, coalesce(reply, '') AS reply FROM model_replies WHERE task = 'answer' AND status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
)
SELECT endpoint, count(*) AS replies,
    count(*) FILTER (reply ILIKE '%I lack the facts to answer this.%') AS abstained,
    count(*) FILTER (regexp_full_match(reply, '[\t-\r\x{85}\p{Z}]*')) AS blank,
    abstained / replies AS abstain_rate
FROM answers GROUP BY endpoint
