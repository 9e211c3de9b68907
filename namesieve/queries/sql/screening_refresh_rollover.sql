-- uses: usable_items, name_totals, edited_dictionary, trigram_counts
WITH lexicon AS (
    SELECT entity_norm, min(run_date) AS added_on
    FROM (
        SELECT entity_norm, DATE '2025-08-31' AS run_date
        FROM usable_items
        WHERE d >= DATE '2025-06-02' AND gkgrecordid < '20250901'
        UNION ALL
        SELECT entity_norm, DATE '2025-09-30' FROM name_totals
    )
    GROUP BY entity_norm
)
SELECT entity_norm, added_on, coalesce(any_value(mentions), 0) AS mentions,
       count(sanction_id) AS matched_ids, coalesce(any_value(mentions), 0) * count(sanction_id) AS hits
FROM lexicon
LEFT JOIN name_totals USING (entity_norm)
LEFT JOIN RESOLVED(lexicon, edited_dictionary) USING (entity_norm)
GROUP BY entity_norm, added_on
