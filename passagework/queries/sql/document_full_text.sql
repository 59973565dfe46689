WITH
{read_files}
SELECT path, len(pages) AS num_pages, CASE WHEN len(pages) = 0 THEN '' ELSE array_to_string(pages, E'\n') END AS text
FROM read_files
