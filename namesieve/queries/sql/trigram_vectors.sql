-- uses: trigram_counts
SELECT content, 256 AS dims, string_agg(position || ':' || n, ',' ORDER BY position) AS counts
FROM trigram_counts
GROUP BY content
