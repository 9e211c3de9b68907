-- uses: usable_items, name_dictionary, edited_dictionary, trigram_counts
WITH august AS (
    FROM usable_items WHERE d >= DATE '2025-06-02' AND gkgrecordid < '20250901'
), september AS (
    FROM usable_items WHERE d >= DATE '2025-07-02'
), first_lexicon AS (
    SELECT DISTINCT entity_norm FROM august
), second_lexicon AS (
    FROM first_lexicon UNION SELECT entity_norm FROM september
)
SELECT DATE '2025-08-31' AS run_date, * FROM SEVEN_SIZES(august, first_lexicon, name_dictionary)
UNION ALL
SELECT DATE '2025-09-30', * FROM SEVEN_SIZES(september, second_lexicon, edited_dictionary)
