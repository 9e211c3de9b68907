-- uses: mentions_daily
WITH filled AS (
    SELECT d, coalesce(hits, 0) AS hits
    FROM (SELECT DATE '2025-07-02' + unnest(range(91))::INT AS d) LEFT JOIN mentions_daily USING (d)
), compared AS (
    SELECT *, if(count(*) OVER week = 7, avg(hits) OVER week, NULL) AS baseline
    FROM filled
    WINDOW week AS (ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(hits > 2 * baseline, false) AS is_spike FROM compared
