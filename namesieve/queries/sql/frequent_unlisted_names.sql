-- uses: name_totals, name_dictionary
SELECT entity_norm, mentions, sum(mentions) OVER ()::BIGINT AS total_mentions
FROM name_totals ANTI JOIN name_dictionary ON norm_name = entity_norm
QUALIFY mentions * 1000 > total_mentions
