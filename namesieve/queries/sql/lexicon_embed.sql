-- uses: assign_shards, trigram_vectors
SELECT entity_norm AS doc_id, entity_norm, shard,
       ceil(row_number() OVER (PARTITION BY shard ORDER BY entity_norm) / 20000)::INT AS run_no,
       counts
FROM assign_shards JOIN trigram_vectors ON content = entity_norm
