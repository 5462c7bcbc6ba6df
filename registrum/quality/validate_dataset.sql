WITH
-- include quality/bad_labels
, rule_list (table_name, rule_kind, subjects) AS (
    VALUES
        ('user_account', 'required',
            'login fio qualification work_start_date staff_position workslots acks'),
        ('user_account', 'unique', 'login email workslots acks'),
        ('user_account', 'reference', 'acks'),
        ('user_account', 'range', 'work_start_date workslots'),
        ('user_account', 'enum', 'account_role acks'),
        ('user_account', 'length',
            'login password_hash fio phone email staff_position qualification'),
        ('course', 'required', 'direction course_hours prereq_course_ids programs'),
        ('course', 'unique', 'course_name seq_no prereq_course_ids programs'),
        ('course', 'reference', 'prereq_course_ids'),
        ('course', 'range', 'course_hours programs'),
        ('course', 'cross', 'self_prerequisite'),
        ('course', 'length', 'course_name direction'),
        ('teacher_course', 'required', 'tuition_price'),
        ('teacher_course', 'unique', 'primary_key'),
        ('teacher_course', 'reference', 'teacher_id course_id'),
        ('teacher_course', 'range', 'tuition_price'),
        ('study_group', 'unique', 'group_name curator_teacher_id'),
        ('study_group', 'reference', 'curator_teacher_id curator_staff_id course_id program_id'),
        ('study_group', 'range', 'semester capacity'),
        ('study_group', 'cross', 'curator'),
        ('study_group', 'length', 'group_name'),
        ('enrollment', 'unique', 'student_id'),
        ('enrollment', 'reference', 'student_id group_id'),
        ('enrollment', 'cross', 'period'),
        ('classroom', 'unique', 'room_number'),
        ('classroom', 'range', 'capacity'),
        ('classroom', 'length', 'room_number'),
        ('schedule_version', 'unique', 'version_no is_active'),
        ('schedule_version', 'range', 'semester version_no'),
        ('schedule_item', 'unique', 'group_id teacher_id classroom_id'),
        ('schedule_item', 'reference',
            'teacher_id course_id group_id schedule_version_id classroom_id offer'),
        ('schedule_item', 'range', 'day_of_week pair_no'),
        ('payment', 'required', 'price'),
        ('payment', 'unique', 'primary_key'),
        ('payment', 'reference', 'student_id accepted_by_staff_user_id offer'),
        ('payment', 'range', 'price'),
        ('payment', 'enum', 'status'),
        ('entrance_exam', 'unique', 'student_user_id'),
        ('entrance_exam', 'reference', 'student_user_id course_id schedule_item_id'),
        ('entrance_exam', 'range', 'fee'),
        ('entrance_exam', 'cross', 'admission'),
        ('entrance_exam', 'enum', 'pay_status'),
        ('exam_grade', 'required', 'grade_value retake certificate'),
        ('exam_grade', 'unique', 'primary_key certificate'),
        ('exam_grade', 'reference', 'student_user_id examiner_teacher_id course_id'),
        ('exam_grade', 'range', 'retake'),
        ('exam_grade', 'enum', 'retake'),
        ('exam_grade', 'length', 'certificate')
),
-- One row for each stored row and each rule that it breaks.
offence (table_name, rule_kind, subject, row_key) AS (
    SELECT table_name, 'required', column_name, row_key FROM (
-- include quality/missing_required_values
    )
    UNION SELECT table_name, 'range', split_part(column_name, '.', 1), row_key FROM (
-- include quality/range_violations
    )
    UNION SELECT table_name, 'length', split_part(column_name, '.', 1), row_id::varchar FROM (
-- include quality/overlong_text
    )
    UNION SELECT table_name, rule_kind, subjects, row_id::varchar FROM (
-- include quality/cross_column_violations
    ) JOIN rule_list USING (table_name) WHERE rule_kind = 'cross'
    UNION SELECT table_name, 'enum', split_part(column_name, '.', 1), id::varchar FROM bad_labels
    UNION SELECT 'user_account', 'range', 'workslots', user_id::varchar
    FROM (SELECT user_id, unnest(workslots) AS w FROM user_account)
    WHERE w.semester NOT IN (1, 2) OR w.day_of_week NOT BETWEEN 1 AND 7 OR w.pair_no <= 0
    UNION SELECT 'course', 'range', 'programs', course_id::varchar
    FROM (SELECT course_id, unnest(programs) AS p FROM course) WHERE p.seq_no <= 0
    UNION SELECT 'course', 'unique', 'seq_no', course_id::varchar
    FROM (SELECT course_id, unnest(programs) AS p FROM course)
    WHERE p.program_id IS NOT NULL AND p.seq_no IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY p) > 1
    UNION SELECT table_name, 'unique', subject, id::varchar
    FROM (
        SELECT 'user_account', 'workslots', user_id, unnest([
            w.academic_year || ' ' || w.semester || ' ' || w.day_of_week || ' ' || w.pair_no
            FOR w IN workslots
        ]) FROM user_account
        UNION ALL
        SELECT 'user_account', 'acks', user_id,
            unnest([a.schedule_version_id::varchar FOR a IN acks])
        FROM user_account
        UNION ALL
        SELECT 'course', 'prereq_course_ids', course_id, unnest(prereq_course_ids)::varchar
        FROM course
        UNION ALL
        SELECT 'course', 'programs', course_id, unnest([p.program_id::varchar FOR p IN programs])
        FROM course
    ) elements (table_name, subject, id, element)
    GROUP BY table_name, subject, id, element
    HAVING count(element) > 1
    UNION SELECT 'schedule_item', 'unique', subject, schedule_item_id::varchar
    FROM schedule_item UNPIVOT (resource FOR subject IN (group_id, teacher_id, classroom_id))
    QUALIFY count(*) OVER (
        PARTITION BY schedule_version_id, day_of_week, pair_no, subject, resource
    ) > 1
),
tally (table_name, rule_kind, subject, n) AS (
    SELECT table_name, rule_kind, subject, 1 FROM offence
    UNION ALL SELECT table_name, 'reference', subject, orphan_rows FROM (
-- include quality/orphan_references
    )
    UNION ALL
    SELECT table_name, 'unique', if(table_name = 'enrollment', 'student_id', 'is_active'), row_count
    FROM (
-- include quality/single_active_violations
    )
    UNION ALL SELECT table_name, 'unique', CASE
        WHEN key_name IN ('teacher_id/course_id', 'payment_id', 'grade_id') THEN 'primary_key'
        WHEN key_name = 'account_role/email' THEN 'email'
        WHEN key_name = 'academic_year/semester/version_no' THEN 'version_no'
        WHEN key_name = 'certificate_number' THEN 'certificate'
        ELSE split_part(key_name, '/', 1)
    END, row_count FROM (
-- include quality/duplicate_keys
    )
)
SELECT table_name, rule_kind, subject, coalesce(sum(n), 0)::bigint AS violations
FROM (SELECT table_name, rule_kind, unnest(string_split(subjects, ' ')) AS subject FROM rule_list)
LEFT JOIN tally USING (table_name, rule_kind, subject)
GROUP BY ALL
