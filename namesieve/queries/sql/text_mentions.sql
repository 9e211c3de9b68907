-- uses: corpus_window, name_dictionary, entity_mentions
WITH names AS (
    SELECT DISTINCT norm_name, id, string_split(norm_name, ' ') AS spelling
    FROM name_dictionary
    WHERE SCREENABLE(norm_name)
), positions AS (
    SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM (SELECT gkgrecordid, regexp_extract_all(KEY(text_stub), '[^ ]+') AS words FROM corpus_window)
)
SELECT gkgrecordid, norm_name, id AS sanction_id, count(*) AS occurrences,
       EXISTS (
           FROM entity_mentions m
           WHERE m.gkgrecordid = positions.gkgrecordid AND m.entity_norm = norm_name
       ) AS in_lists
FROM positions JOIN names ON spelling[1] = word
WHERE words[start:start + len(spelling) - 1] = spelling
GROUP BY gkgrecordid, norm_name, id
