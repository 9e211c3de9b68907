-- uses: co_mention_links, match_exact
WITH RECURSIVE reached(entity_norm, hops, sanction_id) USING KEY (entity_norm) AS (
    SELECT entity_norm, 0, min(sanction_id) FROM match_exact GROUP BY entity_norm
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(sanction_id)
    FROM reached JOIN co_mention_links ON node = entity_norm
    WHERE neighbour NOT IN (SELECT entity_norm FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
