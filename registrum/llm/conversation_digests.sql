WITH listed AS (
    SELECT *, coalesce(role, '') || chr(10) || text || chr(10) AS line,
           CASE WHEN role = 'assistant' THEN text ELSE '' END AS trained
    FROM (SELECT conv_id, turn, role, coalesce(text, '') AS text FROM conversations)
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(line, '' ORDER BY turn, role, text)) AS turns_sha256,
       sum(length(trained))::bigint AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY turn, role, text)) AS loss_sha256,
       sum(length(line) - 2 + length('<s><|text|></s>')
           + len(regexp_extract_all(line, '<\\*(/?s|\|text\|)>|\[\\*/?INST\]')))::bigint
           AS formatted_chars
FROM listed
GROUP BY conv_id
