-- uses: kept_name_vectors, judged_vectors
SELECT entity_norm, content,
       round(greatest(list_cosine_distance(names.embedding, texts.embedding), 0), 9) AS distance
FROM kept_name_vectors names, judged_vectors texts
WHERE texts.store = 'watchlist_vectors' AND texts.status = 'valid'
