WITH csv AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
               lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x)
           ) AS f
    FROM watchlist_feed_lines
    WHERE file_format = 'csv' AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*)){5}')
), objects AS (
    SELECT line_id,
           [entry->>'id', entry->>'schema', entry->>'name',
            array_to_string(entry->>'$.aliases[*]', ';'),
            array_to_string(entry->>'$.program_ids[*]', ';')] AS f
    FROM (SELECT *, try_cast(line AS JSON) AS entry FROM watchlist_feed_lines)
    WHERE file_format = 'json' AND json_type(entry) = 'OBJECT'
), judged AS (
    SELECT *,
           CASE WHEN f IS NULL THEN 'bad_shape'
                WHEN file_format = 'csv' AND f[1] = 'id' THEN 'header'
                WHEN coalesce(trim(f[1], ' '), '') = '' THEN 'no_id'
                ELSE 'ok' END AS status,
           if(status = 'ok', list_transform(f, lambda x: nullif(x, '')), NULL) AS kept
    FROM watchlist_feed_lines LEFT JOIN (FROM csv UNION ALL FROM objects) USING (line_id)
)
SELECT line_id, dataset, published_on, status,
       kept[1] AS id, kept[2] AS schema, kept[3] AS name, kept[4] AS aliases, kept[5] AS program_ids
FROM judged
