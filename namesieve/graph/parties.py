"""Entity resolution for parties that are listed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from namesieve.functions.names import NameRule
from namesieve.graph.components import connected_components
from namesieve.operators.dictionary import get_listed_parties
from namesieve.operators.joins import lookup_join
from namesieve.operators.mentions import filter_names
from namesieve.runtime import checkpoint


def cluster_parties(dictionary: DataFrame, rule: NameRule = NameRule()) -> DataFrame:
    """Cluster party ids that share a screenable name or alias, directly or transitively."""
    party_names = checkpoint(
        filter_names(get_listed_parties(dictionary), "entity_norm", rule)
    )
    # Linking each party to the minimum id with the same name connects them all with one edge each.
    min_ids = party_names.groupBy("entity_norm").agg(F.min("sanction_id").alias("left"))
    links = lookup_join(
        party_names.withColumnRenamed("sanction_id", "right"), min_ids, "entity_norm"
    )
    ids = dictionary.select(col("id").alias("node")).distinct()
    clusters = connected_components(ids, links.filter(col("left") != col("right")))
    return clusters.toDF("sanction_id", "cluster_id", "cluster_size")
