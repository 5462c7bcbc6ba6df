WITH
-- include sources/csv_records
, latest AS (
    SELECT *
    FROM csv_record
    WHERE file_kind = 'teacher_course' AND sound
    QUALIFY line_id = max(line_id) OVER (PARTITION BY teacher_id, course_id)
)
SELECT
    teacher_id, course_id,
    coalesce(c.tuition_price, t.tuition_price) AS tuition_price,
    t.note,
    if(sound AND c.tuition_price IS DISTINCT FROM t.tuition_price, 'updated', 'unchanged')
        AS outcome
FROM teacher_course t
LEFT JOIN latest c USING (teacher_id, course_id)
UNION
SELECT teacher_id, course_id, tuition_price, note, 'inserted'
FROM latest
ANTI JOIN teacher_course USING (teacher_id, course_id)
