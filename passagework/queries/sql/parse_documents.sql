WITH
{read_files}
SELECT path, regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '') AS filename,
    regexp_extract(split_part(body, chr(12), 1), '(?m)^Title: (.*)', 1) AS title,
    regexp_extract(split_part(body, chr(12), 1), '(?m)^Author: (.*)', 1) AS author,
    len(pages) AS num_pages,
    list_transform(pages, lambda text, number: struct_pack(page_number := number, text := text)) AS pages
FROM read_files WHERE read_files.pages IS NOT NULL
