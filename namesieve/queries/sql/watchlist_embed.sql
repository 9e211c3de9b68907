-- uses: name_dictionary, trigram_vectors
SELECT id AS doc_id, schema, program_ids, dataset, original_name, norm_name,
       coalesce(dims, 0) AS dims, coalesce(counts, '') AS counts
FROM name_dictionary LEFT JOIN trigram_vectors ON content = norm_name
WHERE norm_name IS NOT NULL
