WITH RECURSIVE application AS MATERIALIZED (
    SELECT entrance_exam_id, student_user_id, course_id,
           row_number() OVER (ORDER BY taken_at, entrance_exam_id) AS turn
    FROM entrance_exam x
    WHERE passed AND admitted
        AND student_user_id IN (SELECT user_id FROM user_account WHERE account_role = 'STUDENT')
        AND NOT EXISTS (
            FROM enrollment e LEFT JOIN study_group g USING (group_id)
            WHERE e.student_id = x.student_user_id
                AND (e.end_at IS NULL OR g.course_id = x.course_id)
        )
), seat AS MATERIALIZED (
    SELECT course_id, flatten(list([group_id FOR _ IN range(free)] ORDER BY group_id)) AS groups
    FROM (
        SELECT course_id, group_id, capacity - (
            SELECT count(DISTINCT student_id)
            FROM enrollment e
            WHERE e.group_id = g.group_id AND e.end_at IS NULL
        ) AS free
        FROM study_group g
        WHERE academic_year = 2026 AND semester = 1
    )
    GROUP BY course_id
), walk (turn, students, courses, outcome, group_id) AS (
    SELECT 0::bigint, []::bigint[], []::bigint[], NULL::varchar, NULL::bigint
    UNION ALL
    SELECT turn,
           if(outcome = 'seated', students || [student_user_id], students),
           if(outcome = 'seated', courses || [course_id], courses),
           outcome,
           if(outcome = 'seated', next_seat, NULL)
    FROM (
        SELECT a.*, students, courses,
               groups[1 + len([c FOR c IN courses IF c = a.course_id])] AS next_seat,
               CASE
                   WHEN list_contains(students, student_user_id) THEN 'already_seated'
                   WHEN next_seat IS NOT NULL THEN 'seated'
                   ELSE 'no_seat'
               END AS outcome
        FROM walk
        JOIN application a ON a.turn = walk.turn + 1
        LEFT JOIN seat USING (course_id)
    )
)
SELECT entrance_exam_id, student_user_id, course_id, outcome, group_id,
       CASE WHEN outcome = 'seated'
           THEN len(students) + (SELECT coalesce(max(enrollment_id), 0) FROM enrollment)
       END AS enrollment_id
FROM application JOIN walk USING (turn)
