-- uses: dictionary_vectors
SELECT * EXCLUDE (embedding) FROM dictionary_vectors
