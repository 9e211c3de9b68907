-- uses: judged_vectors
SELECT store, content, status, count(*) AS row_count FROM judged_vectors GROUP BY ALL
