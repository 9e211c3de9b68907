-- uses: name_totals, name_dictionary, trigram_counts
SELECT * FROM NEAREST_ROWS(name_totals, name_dictionary)
