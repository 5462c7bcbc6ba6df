WITH
-- include sources/csv_records
SELECT
    program_id, teacher_id, 3000::decimal(10, 2) AS price,
    min(line_id) AS line_id, count(*) - 1 AS ignored_repeats
FROM csv_record
WHERE file_kind = 'program_teacher' AND program_id IS NOT NULL AND teacher_id IS NOT NULL
GROUP BY program_id, teacher_id
