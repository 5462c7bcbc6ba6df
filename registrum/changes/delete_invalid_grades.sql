SELECT DISTINCT
    grade_id,
    CASE
        WHEN grade_value IS NULL OR grade_value BETWEEN 0 AND 100 THEN 'kept'
        WHEN retake IS NOT NULL THEN 'blocked'
        ELSE 'deleted'
    END AS outcome,
    certificate.certificate_number AS certificate_number,
    if(certificate IS NOT NULL AND outcome <> 'deleted', grade_id, NULL) AS certificate_grade_id
FROM exam_grade
WHERE outcome <> 'kept' OR certificate IS NOT NULL
