WITH
{chat_messages},
requests AS (
    SELECT conv_id, max(pos) + 1 AS sent, regexp_extract_all(arg_max(text, pos), '[^\t-\r\x{85}\p{Z}]+') AS words
    FROM chat_messages WHERE role = 'user' GROUP BY conv_id
)
SELECT conv_id, sent, coalesce(array_to_string(words[1:250], ' '), '') AS reply,
    CASE WHEN len(words) > 250 THEN 'length' ELSE 'stop' END AS finish_reason
FROM requests
