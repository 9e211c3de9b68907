-- uses: edited_dictionary, judged_vectors
SELECT content,
       CASE WHEN parties IS NULL THEN 'orphaned'
            WHEN status IS NULL THEN 'missing'
            WHEN status <> 'valid' THEN 'failed'
            ELSE 'current' END AS status,
       coalesce(parties, 0) AS parties
FROM (
    SELECT norm_name AS content, count(DISTINCT id) AS parties
    FROM edited_dictionary
    WHERE norm_name IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (FROM judged_vectors WHERE store = 'watchlist_vectors') USING (content)
