-- uses: normalize_names, trigram_vectors
SELECT DISTINCT name_key AS content, coalesce(dims, 0) AS dims, coalesce(counts, '') AS counts
FROM normalize_names LEFT JOIN trigram_vectors ON content = name_key
WHERE name_key IS NOT NULL
