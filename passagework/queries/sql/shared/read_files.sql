-- Each raw file with its decoded text, and its pages if it is a readable document.
decoded AS (SELECT path, length, try(decode(content)) AS body FROM raw_files),
read_files AS (
    SELECT *, CASE WHEN starts_with(body, '%DOC' || chr(10)) THEN string_split(body, chr(12))[2:] END AS pages
    FROM decoded
)
