WITH
-- include sources/csv_records
, latest AS (
    SELECT file_kind, max(line_id) AS line_id, CASE file_kind
        WHEN 'course' THEN course_id::varchar
        WHEN 'course_prereq' THEN course_id || '/' || prereq_course_id
        WHEN 'program' THEN program_id::varchar
        WHEN 'program_course' THEN program_id || '/' || course_id
        WHEN 'program_teacher' THEN program_id || '/' || teacher_id
        WHEN 'teacher_course' THEN teacher_id || '/' || course_id
        WHEN 'study_group' THEN group_id::varchar
        ELSE user_id::varchar
    END AS row_key
    FROM csv_record
    WHERE sound
    GROUP BY ALL
), counterpart (file_kind, row_key, held) AS (
    SELECT 'account', user_id::varchar, MAP {
        'login': login, 'password_hash': password_hash, 'role': account_role,
        'is_active': is_active::varchar, 'created_at': created_at::varchar,
        'last_login_at': last_login_at::varchar
    } FROM user_account
    UNION SELECT 'teacher', user_id::varchar, MAP {
        'fio': fio, 'work_start_date': work_start_date::varchar, 'qualification': qualification,
        'interests': interests, 'email': email, 'phone': phone
    } FROM user_account WHERE account_role = 'TEACHER'
    UNION SELECT 'admin_staff', user_id::varchar, MAP {
        'fio': fio, 'position': staff_position, 'phone': phone, 'email': email
    } FROM user_account WHERE account_role = 'ADMIN'
    UNION SELECT 'student', user_id::varchar, MAP {'fio': fio, 'phone': phone, 'email': email}
    FROM user_account WHERE account_role = 'STUDENT'
    UNION SELECT 'course', course_id::varchar, MAP {
        'name': course_name, 'direction': direction, 'hours': course_hours::varchar
    } FROM course
    UNION SELECT 'course_prereq', course_id || '/' || unnest(prereq_course_ids), MAP {} FROM course
    UNION SELECT 'program', program_id::varchar, MAP {
        'name': program_name, 'direction': direction, 'price': price::varchar
    } FROM program
    UNION SELECT 'program_course', program_id || '/' || course_id, MAP {
        'seq_no': min(seq_no)::varchar
    } FROM (SELECT course_id, unnest(programs, recursive := true) FROM course)
    GROUP BY program_id, course_id
    UNION SELECT 'program_teacher', program_id || '/' || teacher_id, MAP {} FROM program_teacher
    UNION SELECT 'teacher_course', teacher_id || '/' || course_id, MAP {
        'tuition_price': tuition_price::varchar, 'note': note
    } FROM teacher_course
    UNION SELECT 'study_group', group_id::varchar, MAP {
        'name': group_name, 'academic_year': academic_year::varchar, 'semester': semester::varchar,
        'capacity': capacity::varchar, 'course_id': course_id::varchar,
        'program_id': program_id::varchar, 'curator_staff_id': curator_staff_id::varchar,
        'curator_teacher_id': curator_teacher_id::varchar
    } FROM study_group
), differing AS (
    SELECT line_id, string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
    FROM latest
    JOIN counterpart USING (file_kind, row_key)
    JOIN csv_value USING (line_id)
    WHERE list_contains(heading, column_name) AND map_contains(held, column_name)
        AND held[column_name] IS DISTINCT FROM typed
    GROUP BY line_id
)
SELECT
    file_kind, row_key, line_id,
    CASE WHEN held IS NULL THEN 'new' WHEN changed_columns IS NULL THEN 'same' ELSE 'changed' END
        AS outcome,
    coalesce(changed_columns, '') AS changed_columns
FROM latest
LEFT JOIN counterpart USING (file_kind, row_key)
LEFT JOIN differing USING (line_id)
