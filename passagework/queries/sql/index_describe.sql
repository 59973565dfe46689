WITH
{valid_passages}
SELECT 'passage_vectors' AS index_name, true AS ready, 'passages' AS source_table, 'id' AS primary_key,
    'embedding' AS source_column, 64 AS dimension, count(*) AS indexed_rows
FROM valid_passages
UNION ALL SELECT 'document_texts', true, 'documents', 'doc_id', 'text', 1024, count(text) FROM documents
UNION ALL SELECT 'passage_texts', false, NULL, NULL, NULL, NULL, NULL
