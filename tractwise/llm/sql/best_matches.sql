-- Scores every query against every other vector, for vectors of one length with unique ids.
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS entries
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, CAST(list_inner_product(q.entries, d.entries) AS BIGINT) AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
