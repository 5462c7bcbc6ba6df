WITH
-- include sources/program_members
, first_pass AS (
    SELECT student_user_id, course_id, min(exam_date) AS passed_at
    FROM exam_grade WHERE passed GROUP BY ALL
),
last_serial AS (
    SELECT coalesce(
        max(try_cast(regexp_extract(certificate.certificate_number, '^PROG-(\d+)$', 1) AS bigint)),
            0
    )
    FROM exam_grade
),
completion AS (
    SELECT student_user_id, program_id, count(*) AS course_count, max(passed_at) AS completed_at
    FROM first_pass JOIN program_member USING (course_id)
    GROUP BY ALL
)
SELECT
    student_user_id, program_id, NULL::bigint AS course_id, course_count, completed_at,
    printf(
        'PROG-%06d', (FROM last_serial) + row_number() OVER (ORDER BY student_user_id, program_id)
    )
        AS certificate_number
FROM completion c
WHERE course_count = (SELECT count(*) FROM program_member m WHERE m.program_id = c.program_id)
