WITH stored (file_kind, heading, vals) AS (
    SELECT 'account', 'user_id,login,password_hash,role,is_active,created_at,last_login_at', [
        user_id::varchar, login, password_hash, account_role,
        CASE is_active WHEN true THEN 'True' WHEN false THEN 'False' END,
        created_at::varchar, last_login_at::varchar
    ]
    FROM user_account
    UNION ALL
    SELECT 'teacher', 'user_id,fio,work_start_date,qualification,interests,email,phone',
           [user_id::varchar, fio, work_start_date::varchar, qualification, interests, email, phone]
    FROM user_account WHERE account_role = 'TEACHER'
    UNION ALL
    SELECT 'admin_staff', 'user_id,fio,position,phone,email',
           [user_id::varchar, fio, staff_position, phone, email]
    FROM user_account WHERE account_role = 'ADMIN'
    UNION ALL
    SELECT 'student', 'user_id,fio,group_id,phone,email', [user_id::varchar, fio, (
        SELECT group_id::varchar FROM enrollment
        WHERE student_id = user_id AND end_at IS NULL
        ORDER BY start_at DESC, enrollment_id DESC LIMIT 1
    ), phone, email]
    FROM user_account WHERE account_role = 'STUDENT'
    UNION ALL
    SELECT 'course', 'course_id,name,direction,hours',
           [course_id::varchar, course_name, direction, course_hours::varchar]
    FROM course
    UNION ALL
    SELECT 'course_prereq', 'course_id,prereq_course_id', [course_id, needed]::varchar[]
    FROM (SELECT course_id, unnest(prereq_course_ids) AS needed FROM course)
    WHERE needed IS NOT NULL
    UNION ALL
    SELECT 'program', 'program_id,name,direction,price',
           [program_id::varchar, program_name, direction, price::varchar]
    FROM program
    UNION ALL
    SELECT 'program_course', 'program_id,course_id,seq_no',
           [entry.program_id, course_id, entry.seq_no]::varchar[]
    FROM (SELECT course_id, unnest(programs) AS entry FROM course)
    WHERE entry IS NOT NULL
    UNION ALL
    SELECT 'program_teacher', 'program_id,teacher_id', [program_id, teacher_id]::varchar[]
    FROM program_teacher
    UNION ALL
    SELECT 'teacher_course', 'teacher_id,course_id,tuition_price,note',
           [teacher_id::varchar, course_id::varchar, tuition_price::varchar, note]
    FROM teacher_course
    UNION ALL
    SELECT 'study_group',
           'group_id,name,academic_year,semester,capacity,course_id,program_id,curator_staff_id,'
               || 'curator_teacher_id',
           [group_id::varchar, group_name] || [
               academic_year, semester, capacity, course_id, program_id, curator_staff_id,
               curator_teacher_id
           ]::varchar[]
    FROM study_group
), record AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_id, string_split(heading, ',') AS names,
           array_to_string(list_transform(vals, lambda v, i: CASE
               WHEN v IS NULL THEN ''
               WHEN ends_with(string_split(heading, ',')[i], '_at') THEN split_part(v, '.', 1)
               WHEN v = '' OR regexp_matches(v, '[,"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
               ELSE v
           END), ',') AS record_text
    FROM (SELECT DISTINCT * FROM stored)
), read AS (
    WITH csv_line AS (
        SELECT line_id, file_kind, '' AS file_name,
               regexp_replace(record_text, '\r\n?', chr(10), 'g') AS line_text
        FROM record
        UNION
        SELECT 0, file_kind, '', heading FROM record
    ),
-- include sources/csv_records
    SELECT line_id, column_name, verdict, if(column_name = 'is_active', value_text, typed) AS typed
    FROM csv_value
)
SELECT file_kind, record_text, CASE
    WHEN bool_or(verdict IN ('malformed', 'too_large')) THEN 'unreadable'
    WHEN bool_or(typed IS DISTINCT FROM vals[list_position(names, column_name)]) THEN 'altered'
    ELSE 'same'
END AS read_back
FROM record JOIN read USING (line_id)
GROUP BY ALL
