-- uses: judged_vectors
SELECT content AS entity_norm, embedding,
       count(*) OVER (PARTITION BY content) AS stored_rows,
       count(checksum) OVER (PARTITION BY content) AS valid_rows,
       checksum
FROM judged_vectors
WHERE store = 'entity_embeddings'
QUALIFY status = 'valid' AND row_number() OVER (PARTITION BY content, status ORDER BY embedding) = 1
