WITH RECURSIVE cell AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS place, floor(1024 * unnest(embedding)::double)::bigint AS x
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroid (step, cluster, place, c) AS (
    SELECT 0, dense_rank() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster, place, x
    FROM cell
    QUALIFY cluster < 8
    UNION ALL
    SELECT step + 1, cluster, place, coalesce(mean, c)
    FROM centroid LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::bigint AS mean
        FROM cell JOIN (
            SELECT vec_id, cluster
            FROM cell JOIN centroid USING (place)
            GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (
                PARTITION BY vec_id ORDER BY sum((x - c) * (x - c)), cluster
            ) = 1
        ) USING (vec_id)
        GROUP BY cluster, place
    ) USING (cluster, place)
    WHERE step < 10
), member AS (
    SELECT vec_id, cluster::int AS cluster, sum((x - c) * (x - c))::bigint AS distance,
           sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256
    FROM cell JOIN centroid USING (place)
    WHERE step = 10
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::bigint AS cluster_inertia,
       (sum(distance) OVER ())::bigint AS inertia,
       centroid_sha256
FROM member
