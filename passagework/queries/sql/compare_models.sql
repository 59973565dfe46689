SELECT question AS prompt, count(*) AS asked, md5(E'chat-small\n' || question) AS reply_small,
    md5(E'chat-large\n' || question) AS reply_large, md5(E'chat-tuned\n' || question) AS reply_tuned
FROM question_log WHERE question IS NOT NULL GROUP BY question
