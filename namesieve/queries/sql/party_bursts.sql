-- uses: usable_items, resolve_matches
WITH moments AS (
    SELECT sanction_id, dt, count(*) AS hits, min(distance) AS distance,
           dt > lag(dt) OVER (PARTITION BY sanction_id ORDER BY dt) + INTERVAL 24 HOUR AS after_pause
    FROM usable_items JOIN resolve_matches USING (entity_norm)
    WHERE d >= DATE '2025-07-02' AND dt IS NOT NULL
    GROUP BY sanction_id, dt
)
SELECT sanction_id, min(dt) AS first_at, max(dt) AS last_at, sum(hits)::BIGINT AS hits,
       1 - min(distance) AS risk_score
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sanction_id ORDER BY dt) AS burst_no
    FROM moments
)
GROUP BY sanction_id, burst_no
