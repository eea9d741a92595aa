WITH usable AS MATERIALIZED (FROM $usable_embeddings), scored AS (
    SELECT a.vec_id AS query_id, b.vec_id, list_cosine_similarity(a.vector, b.vector) AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE a.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
