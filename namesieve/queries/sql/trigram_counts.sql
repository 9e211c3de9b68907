-- uses: usable_items, feed_mentions, name_dictionary, change_spellings, normalize_names
WITH texts(content) AS (
    SELECT entity_norm FROM usable_items
    UNION SELECT entity_norm FROM feed_mentions
    UNION SELECT entity_norm FROM entity_lexicon
    UNION SELECT entity_norm FROM entity_embeddings
    UNION SELECT norm_name FROM name_dictionary
    UNION SELECT norm_name FROM change_spellings
    UNION SELECT name_key FROM normalize_names
    UNION SELECT KEY(entity_raw) FROM match_reviews
), counted AS (
    SELECT content, ('0x' || md5(substr(' ' || content || ' ', start, 3))[:2])::INT AS position,
           count(*) AS n
    FROM (SELECT content, unnest(generate_series(1, length(content))) AS start FROM texts)
    WHERE trim(content, ' ') <> ''
    GROUP BY ALL
)
SELECT *, sum(n * n) OVER (PARTITION BY content)::BIGINT AS squares FROM counted
