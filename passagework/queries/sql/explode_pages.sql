WITH
{parsed_pages}
SELECT * FROM parsed_pages
