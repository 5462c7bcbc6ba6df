WITH
-- include changes/child_rows
SELECT
    table_name, row_number() OVER (PARTITION BY table_name ORDER BY place) AS row_id, user_id,
    grade_id, detail
FROM child_row
