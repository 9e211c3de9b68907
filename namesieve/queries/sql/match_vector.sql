-- uses: nearest_dictionary_rows
SELECT * FROM nearest_dictionary_rows WHERE distance <= 0.22
