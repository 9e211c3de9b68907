SELECT *,
       CASE WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) = 0 THEN 'empty'
            WHEN len(embedding) <> 64 THEN 'wrong_length'
            WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 64 THEN 'not_finite'
            WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
            ELSE 'valid' END AS status,
       CASE WHEN status = 'valid'
            THEN list_sum(list_transform(embedding, lambda x, i: i * abs(x))) END AS checksum
FROM (
    SELECT 'entity_embeddings' AS store, entity_norm AS content, embedding FROM entity_embeddings
    UNION ALL
    SELECT 'watchlist_vectors', content, embedding FROM watchlist_vectors
)
