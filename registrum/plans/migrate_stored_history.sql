-- Each offered row: whether it keeps its own rules, the keys that it claims, of which the first is
-- the one that others refer to, and the rows that it needs, as `<table> <key>`.
WITH RECURSIVE offer (table_name, source_id, place, valid, claims, needs) AS (
    SELECT 'account', user_id, 0,
           length(login) <= 50 AND length(password_hash) <= 255
               AND account_role IN ('STUDENT', 'TEACHER', 'ADMIN'),
           [user_id::varchar, login], []
    FROM user_account
    UNION ALL
    SELECT map {'TEACHER': 'teacher', 'ADMIN': 'admin_staff', 'STUDENT': 'student'}[account_role],
           user_id, 0,
           length(fio) <= 150 AND ifnull(length(phone), 0) <= 30 AND ifnull(length(email), 0) <= 254
               AND CASE account_role
                   WHEN 'TEACHER'
                       THEN length(qualification) <= 60 AND work_start_date <= DATE '2026-07-01'
                   WHEN 'ADMIN' THEN length(staff_position) <= 80
                   ELSE true
               END,
           [user_id::varchar, if(account_role <> 'STUDENT', email, NULL)], ['account ' || user_id]
    FROM user_account
    WHERE account_role IN ('STUDENT', 'TEACHER', 'ADMIN')
    UNION ALL
    SELECT 'teacher_workslot', user_id, place,
           w.academic_year IS NOT NULL AND w.semester IN (1, 2) AND w.day_of_week BETWEEN 1 AND 7
               AND w.pair_no > 0,
           [user_id || ' ' || w::varchar], ['teacher ' || user_id]
    FROM user_account, unnest(workslots) WITH ORDINALITY AS _(w, place)
    UNION ALL
    SELECT 'schedule_ack', user_id, place,
           a.schedule_version_id IS NOT NULL AND a.status IN ('SEEN', 'APPROVED', 'REJECTED'),
           [a.schedule_version_id || ' ' || user_id],
           ['teacher ' || user_id, 'schedule_version ' || a.schedule_version_id]
    FROM user_account, unnest(acks) WITH ORDINALITY AS _(a, place)
    UNION ALL
    SELECT 'audit_log', event_id, user_id,
           user_id IS NOT NULL AND ts IS NOT NULL AND length(event_type) <= 50,
           [event_id::varchar], ['account ' || user_id]
    FROM events
    UNION ALL
    SELECT 'classroom', classroom_id, 0, length(room_number) <= 20 AND capacity > 0,
           [classroom_id::varchar, room_number], []
    FROM classroom
    UNION ALL
    SELECT 'course', course_id, 0,
           length(course_name) <= 150 AND length(direction) <= 60 AND course_hours > 0,
           [course_id::varchar, course_name], []
    FROM course
    UNION ALL
    SELECT 'course_prereq', course_id, place, needed <> course_id, [course_id || ' ' || needed],
           ['course ' || course_id, 'course ' || needed]
    FROM course, unnest(prereq_course_ids) WITH ORDINALITY AS _(needed, place)
    UNION ALL
    SELECT 'program', program_id, 0,
           length(program_name) <= 120 AND length(direction) <= 60 AND price >= 0,
           [program_id::varchar, program_name], []
    FROM program
    UNION ALL
    SELECT 'program_course', course_id, place, p.program_id IS NOT NULL AND p.seq_no > 0,
           [p.program_id || ' ' || course_id, p.program_id || ' ' || p.seq_no],
           ['course ' || course_id, 'program ' || p.program_id]
    FROM course, unnest(programs) WITH ORDINALITY AS _(p, place)
    UNION ALL
    SELECT 'program_teacher', program_id, 0, price >= 0, [program_id || ' ' || teacher_id],
           ['program ' || program_id, 'teacher ' || teacher_id]
    FROM program_teacher
    UNION ALL
    SELECT 'teacher_course', teacher_id, 0, tuition_price >= 0, [teacher_id || ' ' || course_id],
           ['teacher ' || teacher_id, 'course ' || course_id]
    FROM teacher_course
    UNION ALL
    SELECT 'study_group', group_id, 0,
           length(group_name) <= 50 AND semester IN (1, 2) AND capacity BETWEEN 1 AND 10
               AND (curator_staff_id IS NULL) <> (curator_teacher_id IS NULL),
           [
               group_id::varchar, group_name,
               curator_teacher_id || ' ' || academic_year || ' ' || semester
           ],
           [
               'course ' || course_id, 'program ' || program_id,
               'admin_staff ' || curator_staff_id, 'teacher ' || curator_teacher_id
           ]
    FROM study_group
    UNION ALL
    SELECT 'student_group_enrollment', enrollment_id, 0, ifnull(end_at >= start_at, true),
           [enrollment_id, if(end_at IS NULL, student_id, NULL)]::varchar[],
           ['student ' || student_id, 'study_group ' || group_id]
    FROM enrollment
    UNION ALL
    SELECT 'schedule_version', schedule_version_id, 0, semester IN (1, 2) AND version_no > 0,
           [
               schedule_version_id::varchar, academic_year || ' ' || semester || ' ' || version_no,
               if(is_active, academic_year || ' ' || semester, NULL)
           ],
           []
    FROM schedule_version
    UNION ALL
    SELECT 'schedule_item', schedule_item_id, 0, day_of_week BETWEEN 1 AND 7 AND pair_no > 0,
           [schedule_item_id::varchar] || [
               concat_ws(' ', schedule_version_id, day_of_week, pair_no, booked)
               FOR booked IN [group_id, teacher_id, classroom_id]
           ],
           [
               'schedule_version ' || schedule_version_id, 'study_group ' || group_id,
               'teacher ' || teacher_id, 'course ' || course_id, 'classroom ' || classroom_id,
               'teacher_course ' || teacher_id || ' ' || course_id
           ]
    FROM schedule_item
    UNION ALL
    SELECT 'payment', payment_id, 0, price > 0 AND status IN ('PAID', 'CANCELED', 'REFUND'),
           [payment_id::varchar],
           [
               'student ' || student_id, 'teacher_course ' || teacher_id || ' ' || course_id,
               'admin_staff ' || accepted_by_staff_user_id
           ]
    FROM payment
    UNION ALL
    SELECT 'entrance_exam', entrance_exam_id, 0,
           fee >= 0 AND admitted <= passed AND pay_status IN ('NOT_REQUIRED', 'UNPAID', 'PAID'),
           [entrance_exam_id::varchar, student_user_id || ' ' || course_id],
           [
               'student ' || student_user_id, 'course ' || course_id,
               'schedule_item ' || schedule_item_id
           ]
    FROM entrance_exam
    UNION ALL
    SELECT 'exam_grade', grade_id, 0, grade_value IS NOT NULL, [grade_id::varchar],
           [
               'student ' || student_user_id, 'course ' || course_id,
               'teacher ' || examiner_teacher_id
           ]
    FROM exam_grade
    UNION ALL
    SELECT 'retake', grade_id, 0,
           retake.attempt_no > 0 AND retake.is_free IS NOT NULL AND retake.fee >= 0
               AND retake.pay_status IN ('NOT_REQUIRED', 'UNPAID', 'PAID'),
           [grade_id::varchar], ['exam_grade ' || grade_id]
    FROM exam_grade
    WHERE retake IS NOT NULL
    UNION ALL
    SELECT 'certificate', grade_id, 0,
           length(certificate.certificate_number) <= 30 AND certificate.issued_at IS NOT NULL,
           [certificate.certificate_number], ['exam_grade ' || grade_id]
    FROM exam_grade
    WHERE certificate IS NOT NULL
    UNION ALL
    SELECT 'certificate', certificate_id, NULL,
           length(certificate_number) <= 30 AND issued_at IS NOT NULL
               AND (course_id IS NULL) <> (program_id IS NULL),
           [certificate_number],
           [
               'student ' || student_user_id, 'course ' || course_id, 'program ' || program_id,
               'exam_grade ' || grade_id
           ]
    FROM paper_certificate
), queued AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY place IS NULL, source_id, place) AS turn FROM offer
), duplicate AS MATERIALIZED (
    SELECT turn
    FROM queued, unnest(claims) WITH ORDINALITY AS _(claim, key_no)
    WHERE valid AND claim IS NOT NULL
    QUALIFY turn > min(turn) OVER (PARTITION BY table_name, key_no, claim)
), standing AS MATERIALIZED (
    SELECT turn, table_name || ' ' || claims[1] AS known_as, needs
    FROM queued ANTI JOIN duplicate USING (turn)
    WHERE valid
), need AS MATERIALIZED (
    SELECT turn, known_as, unnest(needs) AS parent FROM standing
), orphan AS (
    SELECT turn, known_as
    FROM need
    WHERE parent IS NOT NULL AND parent NOT IN (SELECT known_as FROM standing)
    UNION
    SELECT need.turn, need.known_as FROM need JOIN orphan ON need.parent = orphan.known_as
)
SELECT table_name, source_id, CASE
    WHEN valid IS NOT TRUE THEN 'invalid'
    WHEN turn IN (SELECT turn FROM duplicate) THEN 'duplicate'
    WHEN turn IN (SELECT turn FROM orphan) THEN 'orphaned'
    ELSE 'loaded'
END AS outcome, count(*) AS row_count
FROM queued
GROUP BY ALL
