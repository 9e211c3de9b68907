-- uses: judged_vectors
SELECT content AS entity_norm, checksum
FROM judged_vectors
WHERE store = 'entity_embeddings' AND status = 'valid'
