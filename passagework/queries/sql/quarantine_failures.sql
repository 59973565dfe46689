WITH
{read_files}
SELECT path, length,
    CASE
        WHEN length = 0 THEN 'empty'
        WHEN body IS NULL THEN 'bad_encoding'
        WHEN pages IS NULL THEN 'not_a_document'
        WHEN len(pages) = 0 THEN 'no_pages'
        WHEN NOT regexp_matches(array_to_string(pages, ' '), '[^\t-\r\x{85}\p{Z}]') THEN 'no_text'
        ELSE 'ok'
    END AS verdict
FROM read_files
