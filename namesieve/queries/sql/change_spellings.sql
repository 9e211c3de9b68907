SELECT *, KEY(original_name) AS norm_name
FROM (
    SELECT change_id, changed_at, id, schema, program_ids, dataset,
           unnest([name] || list_filter(
               list_transform(
                   regexp_split_to_array(coalesce(aliases, ''), '[;|]'), lambda piece: STRIP(piece)
               ),
               lambda alias: alias <> ''
           )) AS original_name
    FROM (SELECT DISTINCT * FROM watchlist_changes WHERE op <> 'remove')
)
