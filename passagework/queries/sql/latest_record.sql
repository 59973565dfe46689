SELECT user_id AS experiment_id, event_id AS run_id, ts AS start_time FROM events WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
