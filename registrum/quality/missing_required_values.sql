WITH faults AS (
    SELECT 'user_account' AS table_name, user_id::varchar AS row_key, unnest([
        if(login IS NULL, 'login', NULL),
        if(fio IS NULL, 'fio', NULL),
        if(account_role = 'TEACHER' AND qualification IS NULL, 'qualification', NULL),
        if(account_role = 'TEACHER' AND work_start_date IS NULL, 'work_start_date', NULL),
        if(account_role = 'ADMIN' AND staff_position IS NULL, 'staff_position', NULL),
        if(true IN [
            w.academic_year::int + w.semester + w.day_of_week + w.pair_no IS NULL FOR w IN workslots
        ], 'workslots', NULL),
        if(true IN [a.schedule_version_id IS NULL OR a.status IS NULL FOR a IN acks], 'acks', NULL)
    ]) AS column_name
    FROM user_account
    UNION
    SELECT 'course', course_id::varchar, unnest([
        if(direction IS NULL, 'direction', NULL),
        if(course_hours IS NULL, 'course_hours', NULL),
        if(true IN [p IS NULL FOR p IN prereq_course_ids], 'prereq_course_ids', NULL),
        if(true IN [p.program_id IS NULL OR p.seq_no IS NULL FOR p IN programs], 'programs', NULL)
    ])
    FROM course
    UNION
    SELECT 'teacher_course', teacher_id || '/' || course_id, 'tuition_price'
    FROM teacher_course WHERE tuition_price IS NULL
    UNION
    SELECT 'payment', payment_id::varchar, 'price' FROM payment WHERE price IS NULL
    UNION
    SELECT 'exam_grade', grade_id::varchar, unnest([
        if(grade_value IS NULL, 'grade_value', NULL),
        if(retake IS NOT NULL AND (
            retake.attempt_no IS NULL OR retake.is_free IS NULL
            OR retake.fee IS NULL OR retake.pay_status IS NULL
        ), 'retake', NULL),
        if(certificate IS NOT NULL AND (
            certificate.certificate_number IS NULL OR certificate.issued_at IS NULL
        ), 'certificate', NULL)
    ])
    FROM exam_grade
)
SELECT * FROM faults WHERE column_name IS NOT NULL
