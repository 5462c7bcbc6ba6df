-- The columns of a loaded term's summary that do not depend on which teacher a group was given.
WITH
-- include plans/loaded_records
, enrolled AS (
    SELECT
        s.user_id AS student_id, s.group_id, g.course_id,
        s.user_id::hugeint + s.group_id AS turn,
        EXISTS (FROM new_link o WHERE o.file_kind = 'teacher_course' AND o.course_id = g.course_id)
            AS billed,
        (SELECT list(user_id ORDER BY user_id) FROM new_staff) AS staff,
        (
            SELECT list(c.course_id ORDER BY c.course_id)
            FROM new_course c WHERE c.course_id <> g.course_id
        )
            AS other_courses,
        (40 + (s.user_id % 61 + 61) % 61)::smallint AS first_score
    FROM new_student s
    JOIN new_group g USING (group_id)
)
SELECT
    student_id, group_id, course_id, billed,
    if(billed, staff[((turn % len(staff) + len(staff)) % len(staff))::bigint + 1], NULL)
        AS cashier_id,
    coalesce(other_courses[
        ((turn % len(other_courses) + len(other_courses)) % len(other_courses))::bigint + 1
    ], course_id) AS entrance_course_id,
    first_score,
    if(first_score < 60, 70 + (student_id % 31 + 31) % 31, NULL)::smallint AS retake_score,
    printf('CERT-%06d', if(
        first_score >= 60,
        row_number() OVER (ORDER BY student_id),
        count(*) OVER () + row_number() OVER (PARTITION BY first_score < 60 ORDER BY student_id)
    )) AS certificate_number
FROM enrolled
