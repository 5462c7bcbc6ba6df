SELECT
    'user_account' AS table_name, user_id::varchar AS row_key,
    'work_start_date' AS column_name, work_start_date::varchar AS value_text
FROM user_account WHERE work_start_date > DATE '2026-07-01'
UNION SELECT 'course', course_id::varchar, 'course_hours', course_hours::varchar
FROM course WHERE course_hours <= 0
UNION SELECT 'teacher_course', teacher_id || '/' || course_id, 'tuition_price',
    tuition_price::varchar
FROM teacher_course WHERE tuition_price < 0
UNION SELECT 'study_group', group_id::varchar, 'semester', semester::varchar
FROM study_group WHERE semester NOT IN (1, 2)
UNION SELECT 'study_group', group_id::varchar, 'capacity', capacity::varchar
FROM study_group WHERE capacity < 1 OR capacity > 10
UNION SELECT 'classroom', classroom_id::varchar, 'capacity', capacity::varchar
FROM classroom WHERE capacity <= 0
UNION SELECT 'schedule_version', schedule_version_id::varchar, 'semester', semester::varchar
FROM schedule_version WHERE semester NOT IN (1, 2)
UNION SELECT 'schedule_version', schedule_version_id::varchar, 'version_no', version_no::varchar
FROM schedule_version WHERE version_no <= 0
UNION SELECT 'schedule_item', schedule_item_id::varchar, 'day_of_week', day_of_week::varchar
FROM schedule_item WHERE day_of_week < 1 OR day_of_week > 7
UNION SELECT 'schedule_item', schedule_item_id::varchar, 'pair_no', pair_no::varchar
FROM schedule_item WHERE pair_no <= 0
UNION SELECT 'payment', payment_id::varchar, 'price', price::varchar
FROM payment WHERE price <= 0
UNION SELECT 'entrance_exam', entrance_exam_id::varchar, 'fee', fee::varchar
FROM entrance_exam WHERE fee < 0
UNION SELECT 'exam_grade', grade_id::varchar, 'retake.attempt_no', retake.attempt_no::varchar
FROM exam_grade WHERE retake.attempt_no <= 0
UNION SELECT 'exam_grade', grade_id::varchar, 'retake.fee', retake.fee::varchar
FROM exam_grade WHERE retake.fee < 0
