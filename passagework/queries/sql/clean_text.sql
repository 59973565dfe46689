WITH
{parsed_pages},
judged AS (
    SELECT doc_path, page_idx, string_split(text, E'\n') AS lines,
        list_filter(lines, lambda line: NOT regexp_matches(
            regexp_replace(line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
            '\.{3,} *[0-9]+$|^(?i:page [0-9]+( of [0-9]+)?)$'
        )) AS kept
    FROM parsed_pages
)
SELECT doc_path, page_idx, coalesce(array_to_string(kept, E'\n'), '') AS text, (len(lines) - len(kept))::INT AS removed
FROM judged
