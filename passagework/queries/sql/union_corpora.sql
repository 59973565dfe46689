WITH
{parsed_pages},
{read_files}
SELECT 'parsed' AS origin, doc_path AS path, page_idx, text FROM parsed_pages
UNION ALL
SELECT 'files', path, generate_subscripts(pages, 1), unnest(pages) FROM read_files
