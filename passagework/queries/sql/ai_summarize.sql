WITH openings AS (
    SELECT doc_id, regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+') AS all_words,
        CASE WHEN len(all_words) = 0 THEN '' ELSE array_to_string(all_words[1:50], ' ') END AS opening
    FROM documents
)
SELECT doc_id,
    CASE WHEN len(all_words) <= 50 THEN opening
        ELSE coalesce(nullif(regexp_extract(opening, '^(.*[.!?])( |$)', 1), ''), opening)
    END AS summary,
    len(regexp_extract_all(summary, '[^ ]+'))::INT AS words
FROM openings
