WITH
-- include plans/loaded_records
SELECT
    file_kind, file_name,
    count(*) AS physical_lines,
    count(*) FILTER (line_id = header_id) AS header_lines,
    count(*) FILTER (line_id > header_id AND line_text = '') AS empty_lines,
    count(*) FILTER (line_id IN (SELECT line_id FROM loaded)) AS loaded_lines,
    count(*) FILTER (
        line_id > header_id AND line_text <> '' AND line_id NOT IN (SELECT line_id FROM loaded)
    ) AS quarantined_lines
FROM csv_line JOIN csv_header USING (file_kind, file_name)
GROUP BY ALL
