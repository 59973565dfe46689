WITH styles(style, preamble) AS (
    VALUES ('plain', ''),
        ('step_by_step', 'For the following question, answer the question, but walk through your line of reasoning '
            || E'step by step to arrive at the answer:\n\n'),
        ('abstain', 'For the following question, only respond if you have sufficient information to generate a '
            || 'confident answer. If you cannot do so, then simply respond '
            || '''Sorry - I don''t have enough information to answer that.''' || E'\n\nQuestion:\n')
)
SELECT question_id, style, preamble || question AS prompt, md5(E'default\n' || prompt) AS response
FROM question_log, styles
