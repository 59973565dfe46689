WITH
{valid_passages}
SELECT id, pdf_name, dept, content, embedding, sqrt(list_dot_product(vector, vector)) AS norm FROM valid_passages
