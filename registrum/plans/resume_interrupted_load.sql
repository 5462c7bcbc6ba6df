WITH
-- include plans/loaded_records
, staging (file_kind, stage) AS (
    VALUES
        ('account', 1), ('teacher', 2), ('admin_staff', 2), ('course', 3), ('course_prereq', 3),
        ('program', 4), ('program_course', 4), ('program_teacher', 4), ('teacher_course', 5),
        ('study_group', 6), ('student', 6)
)
SELECT
    file_kind AS table_name,
    stage,
    if(stage < 4, count(line_id), 0) AS rows_after_stop,
    if(stage < 4, 1, 2) AS committed_by_run,
    count(line_id) AS final_rows,
    coalesce(sum(coalesce(user_id, group_id, program_id, teacher_id, course_id)), 0)::decimal(38, 0)
        AS id_sum
FROM staging
LEFT JOIN loaded USING (file_kind)
GROUP BY file_kind, stage
