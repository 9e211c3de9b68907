-- uses: numbered_articles, usable_items
SELECT source_name,
       count(*) AS row_count,
       count(*) - count(DISTINCT gkgrecordid) AS repeated_ids,
       count(*) FILTER (d IS NULL) AS undated,
       count(*) FILTER (d > DATE '2025-09-30') AS future_dated,
       count(*) FILTER (
           try_strptime(regexp_extract(gkgrecordid, '^[0-9]{8}'), '%Y%m%d')::DATE - d >= 2
       ) AS late_rows,
       count(*) FILTER (row_no NOT IN (SELECT row_no FROM usable_items)) AS nameless
FROM numbered_articles
GROUP BY source_name
