-- include sources/csv_records
, claim AS (
    SELECT line_id, file_kind, unnest([
        'primary ' || CASE file_kind
            WHEN 'course' THEN course_id::varchar
            WHEN 'course_prereq' THEN course_id || ' ' || prereq_course_id
            WHEN 'program' THEN program_id::varchar
            WHEN 'program_course' THEN program_id || ' ' || course_id
            WHEN 'program_teacher' THEN program_id || ' ' || teacher_id
            WHEN 'teacher_course' THEN teacher_id || ' ' || course_id
            WHEN 'study_group' THEN group_id::varchar
            ELSE user_id::varchar
        END,
        'login ' || login,
        'name ' || name,
        'email ' || if(file_kind <> 'student', email, NULL),
        'place ' || program_id || ' ' || seq_no,
        'curator ' || curator_teacher_id || ' ' || academic_year || ' ' || semester
    ]) AS claimed
    FROM csv_record
    WHERE sound
),
duplicate AS (
    SELECT line_id
    FROM claim
    WHERE claimed IS NOT NULL
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_kind, claimed)
),
original AS MATERIALIZED (SELECT * FROM csv_record ANTI JOIN duplicate USING (line_id) WHERE sound),
new_account AS (SELECT * FROM original WHERE file_kind = 'account'),
new_course AS (SELECT * FROM original WHERE file_kind = 'course'),
new_program AS (SELECT * FROM original WHERE file_kind = 'program'),
new_person AS (SELECT * FROM original SEMI JOIN new_account USING (user_id)),
new_teacher AS (SELECT * FROM new_person WHERE file_kind = 'teacher'),
new_staff AS (SELECT * FROM new_person WHERE file_kind = 'admin_staff'),
new_link AS (
    SELECT *
    FROM original
    WHERE file_kind IN (
            'course_prereq', 'program_course', 'program_teacher', 'teacher_course', 'study_group'
        )
        AND (course_id IS NULL OR course_id IN (SELECT course_id FROM new_course))
        AND (prereq_course_id IS NULL OR prereq_course_id IN (SELECT course_id FROM new_course))
        AND (program_id IS NULL OR program_id IN (SELECT program_id FROM new_program))
        AND (teacher_id IS NULL OR teacher_id IN (SELECT user_id FROM new_teacher))
        AND (curator_teacher_id IS NULL OR curator_teacher_id IN (SELECT user_id FROM new_teacher))
        AND (curator_staff_id IS NULL OR curator_staff_id IN (SELECT user_id FROM new_staff))
),
new_group AS (SELECT * FROM new_link WHERE file_kind = 'study_group'),
new_student AS (
    SELECT * FROM new_person p SEMI JOIN new_group USING (group_id) WHERE p.file_kind = 'student'
),
loaded AS (
    FROM new_account UNION ALL FROM new_course UNION ALL FROM new_program
    UNION ALL FROM new_teacher UNION ALL FROM new_staff UNION ALL FROM new_link
    UNION ALL FROM new_student
)
