WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT number, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts)
), keys AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT [doc_id]) >= 10 AS dropped FROM lines GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM lines JOIN keys USING (line_key)
GROUP BY number, doc_id
