-- uses: article_hits
SELECT program_id, date_trunc('week', d)::DATE AS week_start, count(*) AS hits,
       count(*) FILTER (match_type = 'exact') AS exact_hits,
       count(DISTINCT sanction_id) AS parties, count(DISTINCT gkgrecordid) AS articles,
       round(sum(1 - distance), 9) AS risk_sum
FROM (
    SELECT *,
           unnest(list_distinct(list_transform(
               string_split(program_ids, ';'), lambda piece: trim(piece, ' ')
           ))) AS program_id
    FROM article_hits
)
WHERE program_id <> ''
GROUP BY ALL
