-- uses: nearest_dictionary_rows
WITH bands AS (
    SELECT row_number() OVER (ORDER BY low)::INT AS bin_no, low, lead(low) OVER (ORDER BY low) AS high
    FROM (SELECT unnest([0.00, 0.05, 0.10, 0.15, 0.20, 0.22, 0.30]) AS low)
)
SELECT bin_no, '[' || low || ',' || coalesce(high::TEXT, '+∞') || ')' AS label,
       count(*) FILTER (distance <= 0.22) AS matches,
       count(distance) AS neighbours
FROM bands LEFT JOIN nearest_dictionary_rows ON distance >= low AND distance < coalesce(high, 3)
GROUP BY ALL
