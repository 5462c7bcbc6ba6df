declared_kind (file_kind, specs) AS (
    VALUES
        ('account', 'user_id:id login:50 password_hash:255 role:text is_active:flag '
            || 'created_at:ts last_login_at:ts'),
        ('teacher', 'user_id:id fio:150 work_start_date:date qualification:60 interests:text '
            || 'email:254 phone:30'),
        ('admin_staff', 'user_id:id fio:150 position:80 phone:30 email:254'),
        ('course', 'course_id:id name:150 direction:60 hours:small'),
        ('course_prereq', 'course_id:id prereq_course_id:id'),
        ('program', 'program_id:id name:120 direction:60 price:money'),
        ('program_course', 'program_id:id course_id:id seq_no:small'),
        ('program_teacher', 'program_id:id teacher_id:id'),
        ('teacher_course', 'teacher_id:id course_id:id tuition_price:money note:text'),
        ('study_group', 'group_id:id name:50 academic_year:small semester:small capacity:small '
            || 'course_id:id program_id:id curator_staff_id:id curator_teacher_id:id'),
        ('student', 'user_id:id fio:150 group_id:id phone:30 email:254')
),
declared AS (
    SELECT file_kind, split_part(spec, ':', 1) AS column_name, split_part(spec, ':', 2) AS form
    FROM (SELECT file_kind, unnest(string_split(specs, ' ')) AS spec FROM declared_kind)
),
split_line AS (
    SELECT *, [
        CASE WHEN regexp_full_match(f, '(?s)".*"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields,
    regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)*') AND NOT list_bool_or(
        [length(f) > 131072 FOR f IN regexp_extract_all(line_text, '(^|,)"(([^"]|"")*)', 2)]
        || [false]
    ) AS well_quoted
    FROM csv_line
    WHERE file_kind IN (SELECT file_kind FROM declared_kind)
),
csv_header AS (
    SELECT file_kind, file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS heading
    FROM split_line
    GROUP BY ALL
),
csv_text AS (
    SELECT line_id, file_kind, heading, well_quoted, column_name, form, regexp_replace(
        fields[len(heading) + 1 - list_position(list_reverse(heading), column_name)],
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ) AS trimmed
    FROM split_line
    JOIN csv_header USING (file_kind, file_name)
    JOIN declared USING (file_kind)
    WHERE line_id > header_id AND line_text <> ''
),
csv_value AS MATERIALIZED (
    SELECT
        line_id, file_kind, heading, well_quoted, column_name,
        CASE WHEN lower(trimmed) NOT IN ('', 'null', 'none', 'nan') THEN trimmed END AS value_text,
        CASE
            WHEN form IN ('id', 'small') THEN regexp_full_match(trimmed, '[+-]?\d+(\.0+)?')
            WHEN form = 'money' THEN regexp_full_match(trimmed, '[+-]?\d+(\.\d+)?')
            WHEN form = 'date' THEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d')
                AND try_cast(trimmed AS date)::varchar IS NOT DISTINCT FROM trimmed
            WHEN form = 'ts' THEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND try_cast(trimmed AS timestamp)::varchar IS NOT DISTINCT FROM trimmed
            ELSE true
        END AS well_formed,
        CASE
            WHEN value_text IS NULL OR NOT well_formed THEN NULL
            WHEN form = 'id' THEN try_cast(split_part(trimmed, '.', 1) AS bigint)::varchar
            WHEN form = 'small' THEN try_cast(split_part(trimmed, '.', 1) AS smallint)::varchar
            WHEN form = 'money' THEN try_cast(
                round(try_cast(regexp_extract(trimmed, '^[^.]+(\.\d{1,3})?') AS decimal(38, 3)), 2)
                AS decimal(10, 2)
            )::varchar
            WHEN form = 'flag' THEN (lower(trimmed) IN ('true', 't', '1', 'yes', 'y'))::varchar
            WHEN length(trimmed) > try_cast(form AS int) THEN NULL
            ELSE trimmed
        END AS typed,
        CASE
            WHEN value_text IS NULL THEN 'null'
            WHEN NOT well_formed THEN 'malformed'
            WHEN typed IS NULL THEN 'too_large'
            ELSE 'good'
        END AS verdict
    FROM csv_text
),
csv_typed AS (
    SELECT
        line_id, file_kind, heading, readable,
        v['user_id']::bigint AS user_id, v['login'] AS login, v['password_hash'] AS password_hash,
        v['role'] AS role, v['is_active']::boolean AS is_active,
        v['created_at']::timestamp AS created_at, v['last_login_at']::timestamp AS last_login_at,
        v['fio'] AS fio, v['work_start_date']::date AS work_start_date,
        v['qualification'] AS qualification, v['interests'] AS interests, v['email'] AS email,
        v['phone'] AS phone, v['position'] AS staff_position, v['name'] AS name,
        v['direction'] AS direction, v['hours']::smallint AS course_hours,
        v['course_id']::bigint AS course_id, v['prereq_course_id']::bigint AS prereq_course_id,
        v['program_id']::bigint AS program_id, v['price']::decimal(10, 2) AS price,
        v['seq_no']::smallint AS seq_no, v['teacher_id']::bigint AS teacher_id,
        v['tuition_price']::decimal(10, 2) AS tuition_price, v['note'] AS note,
        v['group_id']::bigint AS group_id, v['academic_year']::smallint AS academic_year,
        v['semester']::smallint AS semester, v['capacity']::smallint AS capacity,
        v['curator_staff_id']::bigint AS curator_staff_id,
        v['curator_teacher_id']::bigint AS curator_teacher_id
    FROM (
        SELECT
            line_id, file_kind, heading,
            map_from_entries(list({'key': column_name, 'value': typed})) AS v,
            bool_and(well_quoted AND verdict IN ('null', 'good')) AS readable
        FROM csv_value
        GROUP BY ALL
    )
),
csv_record AS MATERIALIZED (
    SELECT *, readable AND coalesce(CASE file_kind
        WHEN 'account' THEN role IN ('STUDENT', 'TEACHER', 'ADMIN')
            AND (user_id || login || password_hash || is_active || created_at) IS NOT NULL
        WHEN 'teacher' THEN work_start_date <= DATE '2026-07-01'
            AND (user_id || fio || qualification) IS NOT NULL
        WHEN 'admin_staff' THEN (user_id || fio || staff_position) IS NOT NULL
        WHEN 'course' THEN course_hours > 0 AND (course_id || name || direction) IS NOT NULL
        WHEN 'course_prereq' THEN course_id <> prereq_course_id
        WHEN 'program' THEN price >= 0 AND (program_id || name || direction) IS NOT NULL
        WHEN 'program_course' THEN seq_no > 0 AND program_id IS NOT NULL AND course_id IS NOT NULL
        WHEN 'program_teacher' THEN program_id IS NOT NULL AND teacher_id IS NOT NULL
        WHEN 'teacher_course' THEN tuition_price >= 0
            AND teacher_id IS NOT NULL AND course_id IS NOT NULL
        WHEN 'study_group' THEN semester IN (1, 2) AND capacity BETWEEN 1 AND 10
            AND (curator_staff_id IS NULL) <> (curator_teacher_id IS NULL)
            AND (group_id || name || academic_year || course_id) IS NOT NULL
        WHEN 'student' THEN (user_id || fio || group_id) IS NOT NULL
    END, false) AS sound
    FROM csv_typed
)
