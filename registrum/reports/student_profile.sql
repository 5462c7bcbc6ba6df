WITH last_lesson AS (
    SELECT student_id, course_id
    FROM enrollment
    JOIN schedule_item USING (group_id)
    JOIN schedule_version USING (schedule_version_id)
    QUALIFY row_number() OVER (
        PARTITION BY student_id
        ORDER BY (academic_year, semester, version_no, day_of_week, pair_no, course_id) DESC
    ) = 1
),
pass AS (
    SELECT DISTINCT student_user_id AS student_id, course_id, passed FROM exam_grade WHERE passed
),
spending AS (
    SELECT
        student_id,
        count(DISTINCT course_id) FILTER (status = 'PAID') AS bought,
        count(DISTINCT course_id) FILTER (status = 'PAID' AND passed) AS completed,
        sum(price) FILTER (status = 'PAID') AS paid,
        bool_or(status <> 'PAID') AS unsettled
    FROM (SELECT DISTINCT * FROM payment)
    LEFT JOIN pass USING (student_id, course_id)
    GROUP BY ALL
),
score AS (
    SELECT
        student_user_id AS student_id,
        (round(100 * sum(grade_value) / count(grade_value)) / 100)::decimal(7, 2) AS avg_grade
    FROM (SELECT DISTINCT * FROM exam_grade)
    GROUP BY ALL
)
SELECT
    student_id, fio, email, phone,
    course_name AS last_course,
    coalesce(bought, 0) AS courses_bought,
    if(bought > 0, round(10000 * completed / bought) / 100, 0)::decimal(5, 2) AS completion_pct,
    coalesce(paid, 0)::decimal(20, 2) AS total_paid,
    if(unsettled, 'Нет', 'Да') AS all_paid,
    avg_grade,
    if(bought > completed, 'Да', 'Нет') AS has_unfinished
FROM (SELECT user_id AS student_id, * FROM user_account WHERE account_role = 'STUDENT')
LEFT JOIN spending USING (student_id)
LEFT JOIN score USING (student_id)
LEFT JOIN last_lesson USING (student_id)
LEFT JOIN course USING (course_id)
ORDER BY student_id
