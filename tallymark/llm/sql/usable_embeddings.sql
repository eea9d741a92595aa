SELECT vec_id, label, embedding::DOUBLE[] AS vector
FROM embeddings
WHERE list_bool_and([coalesce(isfinite(number), false) FOR number IN embedding])
    AND list_bool_or([number <> 0 FOR number IN embedding])
