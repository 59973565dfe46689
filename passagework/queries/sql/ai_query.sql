SELECT question_id, md5(E'chat-large\n' || question) AS reply, md5(E'chat-small\n' || question) AS wrapped_reply
FROM question_log
