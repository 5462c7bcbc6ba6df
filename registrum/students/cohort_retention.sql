WITH activity AS (
    SELECT DISTINCT student_id, academic_year, semester
    FROM enrollment JOIN study_group USING (group_id)
    WHERE semester IN (1, 2)
),
intake AS (
    SELECT student_id, academic_year AS cohort_year, semester AS cohort_semester
    FROM activity
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY academic_year, semester) = 1
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_year, cohort_semester) AS cohort_size FROM intake
)
SELECT
    cohort_year, cohort_semester,
    2 * (academic_year::int - cohort_year) + semester - cohort_semester AS terms_since,
    cohort_size,
    count(*) AS active_students,
    (round(10000 * count(*) / cohort_size) / 100)::decimal(5, 2) AS retention_pct
FROM activity
JOIN sized USING (student_id)
GROUP BY cohort_year, cohort_semester, terms_since, cohort_size
