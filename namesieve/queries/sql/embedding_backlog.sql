-- uses: assign_shards, kept_name_vectors
SELECT entity_norm,
       if(entity_norm IN (SELECT entity_norm FROM entity_embeddings), 'failed', 'new') AS reason,
       shard,
       count(*) OVER (PARTITION BY shard) AS shard_size,
       row_number() OVER queue AS queue_no,
       ceil(row_number() OVER queue / 20000)::INT AS run_no
FROM assign_shards ANTI JOIN kept_name_vectors USING (entity_norm)
WINDOW queue AS (PARTITION BY shard ORDER BY entity_norm)
