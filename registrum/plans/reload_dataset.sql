WITH
-- include plans/loaded_records
, judged AS (
    SELECT file_kind, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN NOT sound THEN 'invalid'
        WHEN line_id IN (SELECT line_id FROM duplicate) THEN 'duplicate'
        WHEN line_id IN (SELECT line_id FROM loaded) THEN 'loaded'
        ELSE 'orphaned'
    END AS outcome
    FROM csv_record
)
SELECT
    file_kind AS table_name,
    count(outcome) AS records,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'duplicate') AS duplicate,
    count(*) FILTER (outcome = 'orphaned') AS orphaned,
    count(*) FILTER (outcome = 'loaded') AS loaded
FROM declared_kind
LEFT JOIN judged USING (file_kind)
GROUP BY ALL
