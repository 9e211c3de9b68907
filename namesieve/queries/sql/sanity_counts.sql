-- uses: article_hits
SELECT unnest(['matches_rows', 'top_entities_rows', 'daily_rows']) AS metric,
       unnest([count(*), least(count(DISTINCT sanction_id), 200), count(DISTINCT d)]) AS val
FROM article_hits
