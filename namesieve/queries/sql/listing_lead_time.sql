-- uses: change_spellings, name_dictionary, entity_mentions, early_warnings
WITH listings AS (
    SELECT norm_name, min(changed_at)::DATE AS listed_on
    FROM change_spellings ANTI JOIN name_dictionary USING (norm_name)
    WHERE SCREENABLE(norm_name)
    GROUP BY norm_name
)
SELECT norm_name AS entity_norm, listed_on, count(d) AS mentions_before, min(d) AS first_seen,
       (listed_on - min(d))::INT AS lead_days,
       count(d) > 0 AND norm_name IN (SELECT entity_norm FROM early_warnings) AS warned
FROM listings LEFT JOIN entity_mentions m ON m.entity_norm = norm_name AND d < listed_on
GROUP BY norm_name, listed_on
