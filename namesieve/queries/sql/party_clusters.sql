-- uses: edited_dictionary
WITH RECURSIVE bearers AS (
    SELECT DISTINCT id, norm_name FROM edited_dictionary WHERE SCREENABLE(norm_name)
), reachable(sanction_id, other) AS (
    SELECT id, id FROM edited_dictionary
    UNION
    SELECT sanction_id, b.id
    FROM reachable JOIN bearers a ON a.id = other JOIN bearers b USING (norm_name)
)
SELECT sanction_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY sanction_id
