panel AS (
    SELECT
        course_id, list_sort(list_distinct(list(teacher_id))) AS ids, count(DISTINCT teacher_id)
            AS n
    FROM teacher_course
    GROUP BY course_id
),
substitute AS (SELECT min(user_id) FROM user_account WHERE account_role = 'TEACHER')
