WITH offered AS (
    SELECT id, NULL::BIGINT AS commit_version, embedding FROM passages
    UNION ALL SELECT id, commit_version, embedding FROM passage_changes WHERE change_type <> 'delete'
)
SELECT DISTINCT id, commit_version,
    CASE
        WHEN embedding IS NULL THEN 'missing'
        WHEN len(embedding) <> 64 THEN 'wrong_dimension'
        WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
    END AS reason
FROM offered WHERE reason IS NOT NULL
