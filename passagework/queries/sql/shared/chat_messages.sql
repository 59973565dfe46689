-- The distinct, complete turns of each conversation, numbered from 0.
chat_messages AS (
    SELECT *, (row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) - 1)::INT AS pos
    FROM (SELECT DISTINCT * FROM conversations WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
)
