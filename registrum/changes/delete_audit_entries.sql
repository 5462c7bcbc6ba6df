SELECT event_id AS log_id, user_id, event_type AS action_name, props AS details, ts AS created_at
FROM events
WHERE (event_id = 1 OR event_type = 'error') IS NOT TRUE
