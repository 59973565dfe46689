WITH
{chat_messages}
SELECT own.conv_id, own.pos, own.turn,
    list(struct_pack(role := earlier.role, content := earlier.text) ORDER BY earlier.pos) AS messages
FROM chat_messages own JOIN chat_messages earlier ON earlier.conv_id = own.conv_id AND earlier.pos <= own.pos
WHERE own.role = 'user' GROUP BY ALL
