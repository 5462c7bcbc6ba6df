WITH
-- include catalogue/prerequisite_links
SELECT
    enrollment_id, prereq_course_id, student_id, g.course_id, min(exam_date) AS passed_later_at
FROM enrollment
JOIN study_group g USING (group_id)
JOIN link USING (course_id)
LEFT JOIN exam_grade x ON student_user_id = student_id AND x.course_id = prereq_course_id AND passed
GROUP BY ALL
HAVING count(*) FILTER (exam_date <= start_at) = 0
