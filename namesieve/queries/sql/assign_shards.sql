SELECT DISTINCT entity_norm, (('0x' || md5(entity_norm)[:8])::BIGINT % 40)::INT AS shard
FROM entity_lexicon
