-- One row per page of the parsed documents.
parsed_pages AS (
    SELECT doc_path, filename, num_pages, page_idx, coalesce(page.text, '') AS text
    FROM (SELECT *, unnest(pages) AS page, generate_subscripts(pages, 1) AS page_idx FROM parsed_docs)
)
