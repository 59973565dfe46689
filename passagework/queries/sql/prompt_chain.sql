SELECT question_id,
    E'You are a support engineer tasked with answering questions.\nUser Question:" ' || question || '"' AS prompt,
    md5(prompt) AS support_response
FROM question_log
