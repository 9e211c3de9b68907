-- uses: name_dictionary, judged_vectors
SELECT id AS doc_id, schema, program_ids, dataset, original_name, norm_name, embedding,
       status = 'valid' AS is_valid, checksum
FROM name_dictionary JOIN judged_vectors ON store = 'watchlist_vectors' AND content = norm_name
