WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::double[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS src, b.vec_id AS dst
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND CASE
        WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98
    END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, dst FROM reached JOIN links ON other = src
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
