WITH
-- include sources/csv_records
, applicant AS (
    SELECT login, min(line_id) AS first_line, arg_min(user_id, line_id) AS file_user_id
    FROM csv_record
    ANTI JOIN user_account USING (login)
    WHERE file_kind = 'account' AND sound AND role = 'STUDENT'
    GROUP BY login
)
SELECT
    (SELECT coalesce(max(user_id), 0) FROM user_account) + row_number() OVER (ORDER BY first_line)
        AS user_id,
    login,
    file_user_id,
    (
        SELECT arg_min(fio, line_id) FROM csv_record r
        WHERE file_kind = 'student' AND sound AND r.user_id = file_user_id
    ) AS fio,
    true AS is_active,
    TIMESTAMP '2026-07-01' AS created_at
FROM applicant
