-- The passages after their change feed.
changed_passages AS (
    SELECT * FROM passages WHERE id NOT IN (SELECT id FROM passage_changes)
    UNION ALL
    SELECT id, pdf_name, dept, content, embedding FROM passage_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC) = 1 AND change_type <> 'delete'
)
