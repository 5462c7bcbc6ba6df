WITH
-- include sources/csv_records
, latest AS (
    SELECT *
    FROM csv_record
    WHERE file_kind = 'student' AND sound
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
),
updated AS (
    SELECT
        a.user_id,
        if('fio' IN heading, c.fio, a.fio) AS fio,
        if('phone' IN heading, c.phone, a.phone) AS phone,
        if('email' IN heading, c.email, a.email) AS email
    FROM user_account a
    LEFT JOIN latest c ON c.user_id = a.user_id AND account_role = 'STUDENT'
)
SELECT
    u.*,
    u.fio IS DISTINCT FROM a.fio OR u.phone IS DISTINCT FROM a.phone
        OR u.email IS DISTINCT FROM a.email AS changed
FROM updated u
JOIN user_account a USING (user_id)
