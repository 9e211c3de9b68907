"""Plain Parquet exports for consumers that do not use this library."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from namesieve.sources.folders import Folder


def replace_export(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet export at ``path`` with ``df`` and read it back.

    The previous export is retained until the new files are complete. Its files are then deleted if
    this run wrote them. Files from earlier runs are moved to ``_replaced``, which readers ignore.
    """
    folder = Folder(df.sparkSession, path)
    prefix = f"export-{uuid.uuid4().hex[:12]}"
    previous_files = folder.names("export-*.parquet")
    staging_dir = folder.claim(f"_{prefix}")
    df.write.parquet(f"{folder.path}/{staging_dir}")
    for name in previous_files:
        if name in folder.claimed():
            folder.release(name)
        else:
            folder.create("_replaced")
            folder.move(name, f"_replaced/{name}")
    for index, name in enumerate(folder.names(f"{staging_dir}/*.parquet")):
        folder.move(
            f"{staging_dir}/{name}", folder.claim(f"{prefix}-{index:05d}.parquet")
        )
    folder.release(staging_dir)
    return df.sparkSession.read.parquet(folder.path)
