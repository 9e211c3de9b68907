"""Replay stored tables through a streaming job to backfill its state or to test it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from namesieve.runtime import new_scratch_path
from namesieve.sources.folders import Folder
from namesieve.streaming.job import StreamJob, read_file_stream


def replay(job: StreamJob, *dfs: DataFrame, num_deliveries: int = 3) -> DataFrame:
    """Randomly split the inputs into file deliveries, run the job on each and return its result.

    The job starts for each delivery and stops once it has caught up, as it would under a scheduler,
    so every run after the first resumes from the checkpoint.
    """
    folder = Folder(job.spark, new_scratch_path(job.spark, "replay"))
    streams = []
    for i, df in enumerate(dfs):
        split_df = df.withColumn("delivery", floor(rand(seed=i) * num_deliveries))
        split_df.write.partitionBy("delivery").parquet(f"{folder.path}/held-{i}")
        folder.create(f"landing-{i}")
        streams.append(
            read_file_stream(job.spark, f"{folder.path}/landing-{i}", df.schema)
        )
    for delivery in range(num_deliveries):
        for i in range(len(dfs)):
            if folder.has(staging_path := f"held-{i}/delivery={delivery}"):
                folder.move(staging_path, f"landing-{i}/{delivery}")
        job.catch_up(*streams)
    return job.result()
