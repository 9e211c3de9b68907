WITH split AS (
    SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '')) AS f
    FROM news_feed_lines
), typed AS (
    SELECT line_id, f, f[1] AS gkgrecordid, f[2] AS doc_id,
           try_strptime(regexp_extract(f[3], '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d')::DATE AS d,
           try_strptime(regexp_extract(f[4], '^\d{14}$'), '%Y%m%d%H%M%S') AS dt,
           f[5] AS source_name, f[6] AS tone, f[7] AS persons, f[8] AS orgs, f[9] AS locations,
           f[10] AS themes, f[11] AS text_stub,
           try_cast(regexp_extract(f[12], '^-?\d+(\.\d+)?$') AS DOUBLE) AS avg_tone,
           f[13] AS url
    FROM split
), judged AS (
    SELECT line_id,
           CASE WHEN len(f) <> 13 THEN 'bad_shape'
                WHEN gkgrecordid = 'gkgrecordid' THEN 'header'
                WHEN coalesce(trim(gkgrecordid, ' '), '') = '' THEN 'no_id'
                WHEN (f[3] IS NOT NULL AND d IS NULL) OR (f[4] IS NOT NULL AND dt IS NULL)
                     OR (f[12] IS NOT NULL AND avg_tone IS NULL) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT judged.*, typed.* EXCLUDE (line_id, f)
FROM judged LEFT JOIN typed ON typed.line_id = CASE WHEN status = 'ok' THEN judged.line_id END
