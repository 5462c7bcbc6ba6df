WITH
-- include sources/csv_records
SELECT
    file_kind, column_name,
    count(line_id) AS records,
    count(*) FILTER (verdict = 'null') AS null_count,
    count(*) FILTER (verdict = 'malformed') AS malformed_count,
    count(*) FILTER (verdict = 'too_large') AS too_large_count,
    count(*) FILTER (verdict = 'good') AS good_count,
    count(DISTINCT typed) AS distinct_count
FROM declared
LEFT JOIN csv_value USING (file_kind, column_name)
GROUP BY ALL
