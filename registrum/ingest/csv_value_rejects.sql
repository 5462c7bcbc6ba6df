WITH
-- include sources/csv_records
SELECT line_id, file_kind, column_name, value_text, verdict AS reason
FROM csv_value
WHERE verdict IN ('malformed', 'too_large')
