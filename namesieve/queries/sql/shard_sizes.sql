-- uses: assign_shards
SELECT shard, count(*) AS names FROM assign_shards GROUP BY shard
