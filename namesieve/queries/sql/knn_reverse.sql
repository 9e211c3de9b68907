-- uses: hosted_distances
SELECT content,
       row_number() OVER (PARTITION BY content ORDER BY distance, entity_norm)::INT AS neighbour_rank,
       entity_norm, distance
FROM hosted_distances
JOIN (SELECT content, min(distance, 3)[-1] AS reach FROM hosted_distances GROUP BY content)
    USING (content)
WHERE distance <= reach
QUALIFY neighbour_rank <= 3
