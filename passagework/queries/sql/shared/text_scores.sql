-- Every 'query' row of `texts` against every 'entry' row.
{hashed_vectors},
dots AS (
    SELECT q.key AS qid, e.key AS id, sum(q.weight * e.weight) AS dot
    FROM hashed q JOIN hashed e USING (slot) WHERE q.side = 'query' AND e.side = 'entry' GROUP BY ALL
),
text_scores AS (
    SELECT q.key AS qid, e.key AS id, coalesce(round(dot / nullif(sqrt(q.square * e.square), 0), 6), 0) AS score
    FROM (FROM squares WHERE side = 'query') q
    CROSS JOIN (FROM squares WHERE side = 'entry') e
    LEFT JOIN dots ON dots.qid = q.key AND dots.id = e.key
)
