"""Match distinct names to sanctioned parties and join the matches back to articles.

Each name is matched once, regardless of how often it is mentioned. Additional columns on a name,
such as its mention count, are preserved through all matching steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from namesieve.functions.names import has_text
from namesieve.functions.scores import EXACT, VECTOR, is_exact
from namesieve.operators.embedding import embed_text, filter_valid_vectors
from namesieve.operators.joins import lookup_join
from namesieve.operators.neighbours import NeighbourSearch, QuerySteps
from namesieve.operators.ranking import top_per_group
from namesieve.runtime import SizedDataFrame, measure, run_concurrently
from namesieve.settings import Settings
from namesieve.sources.schemas import MATCHES
from namesieve.vectors.block_search import Ranking

# Columns that describe the matched party. Also used to break ties between equal distances.
PARTY_COLUMNS = ("sanction_id", "sanction_name", "schema", "program_ids")

# Columns of an exact or vector match before the two match types are unioned.
MATCH_COLUMNS = ("entity_norm", *PARTY_COLUMNS, "distance")

_PARTY_COLUMN_RENAMES = {
    "id": "sanction_id",
    "doc_id": "sanction_id",
    "original_name": "sanction_name",
}


def match_exact(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Join distinct names to distinct dictionary spellings on the normalized name."""
    return _join_exact_matches(names, _distinct_spellings(dictionary))


def _distinct_spellings(dictionary: DataFrame) -> SizedDataFrame:
    spellings = dictionary.withColumnsRenamed(
        {**_PARTY_COLUMN_RENAMES, "norm_name": "entity_norm"}
    )
    return measure(spellings.select("entity_norm", *PARTY_COLUMNS).distinct())


def _join_exact_matches(names: DataFrame, spellings: SizedDataFrame) -> DataFrame:
    return lookup_join(names, spellings, "entity_norm").withColumn("distance", lit(0.0))


def select_search_candidates(
    dictionary_vectors: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Select the embedded dictionary rows that can be among a name's ``k`` nearest neighbours."""
    valid_vectors = filter_valid_vectors(dictionary_vectors, dimension)
    return _top_rows_per_text(valid_vectors, k).select(*PARTY_COLUMNS, "embedding")


def _top_rows_per_text(dictionary: DataFrame, k: int) -> DataFrame:
    # Rows with the same text are equidistant from any name, so only the first k can be in the top k.
    return top_per_group(
        dictionary.withColumnsRenamed(_PARTY_COLUMN_RENAMES),
        ["norm_name"],
        PARTY_COLUMNS,
        k,
    )


def build_exact_search(
    dictionary_vectors: DataFrame, dimension: int, k: int
) -> NeighbourSearch:
    """Build an exact ``k``-nearest-neighbour search over stored dictionary vectors."""
    return NeighbourSearch(
        select_search_candidates(dictionary_vectors, dimension, k),
        Ranking(k, PARTY_COLUMNS),
    )


def build_party_search(
    dictionary_vectors: DataFrame, dimension: int, k: int
) -> NeighbourSearch:
    """Build a search like :func:`build_exact_search`, with results deduplicated by party.

    This prevents one party's aliases from displacing other parties from the top ``k``.
    """
    valid_vectors = filter_valid_vectors(
        dictionary_vectors, dimension
    ).withColumnsRenamed(_PARTY_COLUMN_RENAMES)
    ranking = Ranking(k, ("sanction_id", "sanction_name"), one_per="sanction_id")
    spellings = top_per_group(
        valid_vectors, ["sanction_id", "norm_name"], ["sanction_name"]
    )
    return NeighbourSearch(spellings.select(*ranking.ties, "embedding"), ranking)


def filter_vector_matches(neighbours: DataFrame, max_distance: float) -> DataFrame:
    """Keep the nearest neighbours within ``max_distance`` as matches."""
    return neighbours.filter(col("distance") <= max_distance).drop("neighbour_rank")


def union_matches(exact_matches: DataFrame, vector_matches: DataFrame) -> DataFrame:
    """Union exact and vector matches, labelling each row with its ``match_type``."""
    return exact_matches.withColumn("match_type", lit(EXACT)).unionByName(
        vector_matches.withColumn("match_type", lit(VECTOR))
    )


def resolve_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per name and party: exact before vector, then smallest distance."""
    order_by = [~is_exact(), "distance", *PARTY_COLUMNS[1:]]
    return top_per_group(matches, ["entity_norm", "sanction_id"], order_by)


def article_hits(mentions: DataFrame, matches: DataFrame | SizedDataFrame) -> DataFrame:
    """Join mentions to resolved matches, returning one hit per mention and matched party."""
    hits = lookup_join(mentions, matches.select(*MATCHES.names), "entity_norm")
    return hits.select(*mentions.columns, *MATCHES.names[1:])


class Matcher:
    """Matches multiple sets of names against one dictionary, without storing vectors.

    The dictionary is read, embedded and prepared once, at construction. Methods expect distinct
    ``entity_norm`` values, which should be partitioned across the cluster.
    """

    def __init__(self, dictionary: DataFrame, settings: Settings):
        self._settings = settings
        k, model = settings.neighbours, settings.model
        entries = _top_rows_per_text(dictionary.filter(has_text(col("norm_name"))), k)
        embedded = embed_text(
            entries.select(*PARTY_COLUMNS, "norm_name"), model, "norm_name"
        )
        candidates = embedded.filter(size("embedding") > 0).drop("norm_name")
        self._spellings, self._search = run_concurrently(
            dictionary.sparkSession,
            lambda: _distinct_spellings(dictionary),
            lambda: NeighbourSearch(candidates, Ranking(k, PARTY_COLUMNS)),
        )

    def neighbours(self, names: DataFrame, max_distance: float) -> DataFrame:
        """Find each name's nearest dictionary rows, computing ``embedding`` if it is missing."""
        model = None if "embedding" in names.columns else self._settings.model
        return self._search.nearest(names, max_distance, QuerySteps(model))

    def vector_matches(self, names: DataFrame) -> DataFrame:
        max_distance = self._settings.max_distance
        return filter_vector_matches(self.neighbours(names, max_distance), max_distance)

    def matches(self, names: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
        """Return resolved matches, using the names' stored ``vectors`` if provided.

        Without ``vectors``, ``names`` is read twice, so it should be persisted or checkpointed.
        """
        queries = (
            names if vectors is None else vectors.select("entity_norm", "embedding")
        )
        exact_matches = _join_exact_matches(names, self._spellings)
        return resolve_matches(
            union_matches(exact_matches, self.vector_matches(queries))
        )
