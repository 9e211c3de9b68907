"""Analyst queries served from a stored refresh, without reading news, embedding or searching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from namesieve.functions.names import NameRule
from namesieve.operators import risk, triage
from namesieve.operators.joins import lookup_join
from namesieve.plans.refresh import NoCompletedRefreshError
from namesieve.runtime import measure, run_concurrently
from namesieve.sources import schemas
from namesieve.sources.table import Table


class RefreshResults:
    """A read-only view of the last completed refresh in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        properties = Table(spark, f"{folder}/counts").properties
        if "totals" not in properties:
            raise NoCompletedRefreshError(f"{folder} holds no finished refresh")
        self.spark = spark
        self.rule = NameRule(**properties["rule"])
        self.hits = Table(spark, f"{folder}/hits").read(properties["hits"])
        self.totals = Table(spark, f"{folder}/totals").read(properties["totals"])

    def entity_risk(self) -> DataFrame:
        return risk.entity_risk(self.totals)

    def risk_drilldown(self, n: int = 10) -> DataFrame:
        return risk.risk_drilldown_from_hits(self.hits, self.entity_risk(), n)

    def risk_lookup(self, requests: DataFrame) -> DataFrame:
        return risk.risk_lookup(requests, self.entity_risk(), self.rule)

    def risk_report(self, requests: DataFrame) -> DataFrame:
        return risk.risk_report(requests, self.totals)

    def triage(self, reviews: DataFrame, out: str) -> DataFrame:
        """Apply the verdicts in ``reviews``, and return the status of each matched name and party.

        Overwrites three tables under ``out``: the ``cleared`` hits with their deciding review, all
        ``open`` hits with their status, and the ``queue`` of unreviewed pairs.
        """
        reviews = schemas.enforce_schema(reviews, schemas.MATCH_REVIEWS, "reviews")
        pairs = measure(triage.triage_matches(self.totals, reviews, self.rule))
        triaged_hits = lookup_join(
            self.hits,
            pairs.select(*triage.PAIR_KEY_COLUMNS, "status", "review_id"),
            triage.PAIR_KEY_COLUMNS,
        )
        is_cleared = col("status") == triage.CLEARED
        queue = pairs.frame.dropna(subset="queue_no")
        run_concurrently(
            self.spark,
            lambda: Table(self.spark, f"{out}/cleared").replace(
                triaged_hits.filter(is_cleared)
            ),
            lambda: Table(self.spark, f"{out}/open").replace(
                triaged_hits.filter(~is_cleared)
            ),
            lambda: Table(self.spark, f"{out}/queue").replace(
                queue.drop("status", "review_id")
            ),
        )
        return pairs.frame
