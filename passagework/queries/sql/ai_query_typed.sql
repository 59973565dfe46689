WITH answers AS (
    SELECT request_id, task,
        regexp_replace(lower(reply), '^[\t-\r\x{85}\p{Z}".!]+|[\t-\r\x{85}\p{Z}".!]+$', '', 'g') AS bare
    FROM model_replies WHERE status = 200 AND task IN ('yes_no', 'number', 'label')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
)
SELECT request_id, task,
    CASE
        WHEN task = 'yes_no' AND bare IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN task = 'yes_no' AND bare IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS as_boolean,
    CASE WHEN task = 'number' AND regexp_full_match(bare, '[+-]?[0-9]+') THEN try_cast(bare AS BIGINT) END AS as_number,
    CASE WHEN task = 'label' AND bare IN ('urgent', 'not urgent') THEN bare END AS as_label
FROM answers
