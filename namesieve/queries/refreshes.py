"""End-to-end refresh queries: standard, indexed, multilingual, failure recovery and monthly rollover."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from namesieve.learning.romanisation import train_romanisation_model
from namesieve.operators.index import DEFAULT_PROBE_FRACTION
from namesieve.operators.reports import ROW_COUNT_COLUMN, count_rows_per_name
from namesieve.plans.refresh import QuotaExhaustedError, refresh
from namesieve.queries.common import (
    DEFAULT_SETTINGS,
    load_mentions,
    build_monthly_run_inputs,
    run_refresh,
)
from namesieve.runtime import new_scratch_path
from namesieve.settings import Quota, Settings
from namesieve.sources.inputs import load
from namesieve.vectors.onnx_model import OnnxModel

log = logging.getLogger(__name__)

# Spark session config key for the folder containing a pretrained multilingual encoder.
MODEL_FOLDER_KEY = "spark.namesieve.modelFolder"


def screening_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Run the refresh, persist all state and reports, and return the hits."""
    folder = folder or new_scratch_path(spark, "screening")
    return run_refresh(spark, data_dir, folder, settings).hits.read()


def screening_refresh_indexed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Run the refresh with approximate search, probing a fraction of a stored index (10% by default)."""
    probe_fraction = settings.probe_fraction or DEFAULT_PROBE_FRACTION
    return screening_refresh(
        spark, data_dir, replace(settings, probe_fraction=probe_fraction), folder
    )


def semantic_screening(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Run the refresh across scripts and languages, and return the hits with the ``model`` used.

    Semantic matching requires a pretrained encoder, configured via ``spark.namesieve.modelFolder``.
    If unset, fall back to a romanisation model trained on the watchlist, which matches across
    scripts by spelling only.
    """
    if encoder_folder := spark.conf.get(MODEL_FOLDER_KEY, None):
        model = OnnxModel.from_folder(encoder_folder)
    else:
        log.warning(
            "%s is not set, so names match by spelling and not by meaning",
            MODEL_FOLDER_KEY,
        )
        model = train_romanisation_model(load(spark, data_dir, "watchlist"))
    multilingual_settings = replace(
        settings, model=model, names=replace(settings.names, keep_scripts=True)
    )
    hits = screening_refresh(spark, data_dir, multilingual_settings, folder)
    return hits.withColumn("model", lit(model.name))


def screening_refresh_resume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate failure recovery: exhaust the quota halfway through embedding, resume, then rerun.

    Return per-name row counts for the lexicon, vectors and hits, to check for lost or duplicate rows.
    """
    folder = new_scratch_path(spark, "screening")
    name_count = (
        load_mentions(spark, data_dir, settings)
        .select("entity_norm")
        .distinct()
        .count()
    )
    half_quota = Quota(shards=1, per_shard=max(name_count // 2, 1), max_runs=1)
    with suppress(QuotaExhaustedError):
        run_refresh(spark, data_dir, folder, replace(settings, quota=half_quota))
    run_refresh(spark, data_dir, folder, settings)
    store = run_refresh(spark, data_dir, folder, settings)
    return count_rows_per_name(
        lexicon_rows=store.lexicon.table.read(),
        vector_rows=store.name_vectors.table.read(),
        hits=store.hits.read(),
    )


def screening_refresh_rollover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh at the previous month end, then again on the run date with the updated watchlist.

    Return each lexicon name with the date it was added and its current mention, match and hit counts.
    """
    folder = new_scratch_path(spark, "screening")
    for news, watchlist, run_settings in build_monthly_run_inputs(
        spark, data_dir, settings
    ):
        store = refresh(spark, news, watchlist, folder, run_settings)

    hits = store.totals.read().withColumnRenamed("mentions", ROW_COUNT_COLUMN)
    counts = count_rows_per_name(
        mentions=store.mentions(), matched_ids=store.matches.read(), hits=hits
    )
    return store.lexicon.table.read().join(counts, "entity_norm", "left").fillna(0)
