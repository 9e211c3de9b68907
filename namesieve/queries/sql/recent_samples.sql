-- uses: entity_mentions
SELECT entity_norm,
       row_number() OVER (
           PARTITION BY entity_norm
           ORDER BY d DESC, source_name DESC NULLS LAST, url DESC NULLS LAST
       )::INT AS sample_rank,
       d, source_name, url
FROM entity_mentions
QUALIFY sample_rank <= 3
