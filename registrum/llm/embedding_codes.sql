WITH RECURSIVE cell AS MATERIALIZED (
    SELECT vec_id, label, place * 4 // size AS part, place, floor(1024 * component)::bigint AS x
    FROM (
        SELECT vec_id, label, len(embedding) AS size, unnest(range(size)) AS place,
               unnest(embedding)::double AS component
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
), codebook (step, entry, place, c) AS (
    SELECT 0, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x
    FROM cell
    QUALIFY entry < 256
    UNION ALL
    SELECT step + 1, entry, place, coalesce(mean, c)
    FROM codebook LEFT JOIN (
        SELECT entry, place, floor(sum(x) / count(*))::bigint AS mean
        FROM cell JOIN (
            SELECT vec_id, part, entry
            FROM cell JOIN codebook USING (place)
            GROUP BY vec_id, part, entry
            QUALIFY row_number() OVER (
                PARTITION BY vec_id, part ORDER BY sum((x - c) * (x - c)), entry
            ) = 1
        ) USING (vec_id, part)
        GROUP BY entry, place
    ) USING (entry, place)
    WHERE step < 4
), learned AS MATERIALIZED (
    SELECT * FROM codebook WHERE step = 4
), nearest AS (
    SELECT vec_id, label, part, entry, sum((x - c) * (x - c)) AS distance
    FROM cell JOIN learned USING (place)
    GROUP BY vec_id, label, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT vec_id,
       string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::bigint AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::bigint AS label_error,
       (
           SELECT sha256(string_agg(c, ',' ORDER BY part, entry, place))
           FROM learned JOIN (SELECT DISTINCT part, place FROM cell) USING (place)
       ) AS codebooks_sha256
FROM nearest
GROUP BY vec_id, label
