WITH
-- include sources/csv_records
, expected AS (SELECT file_kind, list(column_name) AS wanted FROM declared GROUP BY ALL),
counted AS (
    SELECT
        file_kind, file_name, heading, wanted,
        count(*) FILTER (line_id > header_id AND line_text <> '') AS records,
        count(*) FILTER (line_id > header_id AND line_text = '') AS empty_lines,
        count(*) FILTER (line_text <> '' AND len(fields) < len(heading)) AS short_records,
        count(*) FILTER (len(fields) > len(heading)) AS long_records
    FROM split_line
    JOIN csv_header USING (file_kind, file_name)
    JOIN expected USING (file_kind)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (heading, wanted),
    coalesce(array_to_string(list_sort([c FOR c IN wanted IF c NOT IN heading]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(
        list_sort(list_distinct([c FOR c IN heading IF c NOT IN wanted])), ','
    ), '') AS extra_columns
FROM counted
