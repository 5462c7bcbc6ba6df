WITH
-- include quality/bad_labels
SELECT table_name, column_name, bad_label, count(*) AS row_count, min(id) AS first_row_id
FROM bad_labels
GROUP BY ALL
