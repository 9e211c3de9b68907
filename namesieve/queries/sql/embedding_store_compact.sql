-- uses: kept_name_vectors
SELECT * EXCLUDE (embedding) FROM kept_name_vectors
