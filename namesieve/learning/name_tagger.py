"""Named entity recognition for people and organisations in raw text.

Candidate spans are sequences of capitalised words. A classifier labels each span as a person, an
organisation or neither, based on its tokens and context. The feed's name lists provide the labels.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    count_if,
    element_at,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from namesieve.functions.names import NameRule, tokens, trim_white_space
from namesieve.learning.training import (
    TrainingResult,
    fit_and_reload,
    save_training_metrics,
)
from namesieve.operators.mentions import (
    NAME_LIST_COLUMNS,
    extract_entity_mentions,
    filter_names,
    normalize_names,
    extract_raw_name,
)
from namesieve.runtime import checkpoint
from namesieve.sources.schemas import TEXT, columns, create_empty_df

TAGS_SCHEMA = columns(gkgrecordid=TEXT, entity_norm=TEXT, entity_type=TEXT)

# Class label for each entity type. Class 0 is "not a name".
_CLASSES = {"person": 1, "org": 2}

# A word starts with a capital, a caseless letter or a digit. It may contain hyphens and
# apostrophes, but excludes a possessive suffix.
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_WORD_PATTERN = rf"[\p{{Lu}}\p{{Lo}}\p{{N}}]{_WORD_CHAR_PATTERN}*+(?:(?:-|['’](?!s\b)){_WORD_CHAR_PATTERN}++)*+"
_WORD_SEQUENCE_PATTERN = (
    rf'(?<!{_WORD_CHAR_PATTERN}){_WORD_PATTERN}(?:"?\h++"?{_WORD_PATTERN})*+'
)
_SPAN_DELIMITER = "\x1f"


def extract_candidate_spans(
    articles: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Return one row per screenable span in ``text_stub``, with ``entity_norm`` and ``cues``."""
    other_cols = [name for name in articles.columns if name != "text_stub"]
    delimited = regexp_replace(
        replace("text_stub", lit(_SPAN_DELIMITER)),
        _WORD_SEQUENCE_PATTERN,
        f"{_SPAN_DELIMITER}$0{_SPAN_DELIMITER}",
    )
    # Splitting on the delimiter puts the spans at odd indices and their context at even indices.
    segments, pos = col("pieces"), col("at")
    spans = (
        articles.select(*other_cols, split(delimited, _SPAN_DELIMITER).alias("pieces"))
        .select("*", posexplode(segments).alias("at", "span"))
        .filter(pos % 2 == 1)
    )
    candidates = filter_names(
        normalize_names(spans, "span", "entity_norm", rule), "entity_norm", rule
    )
    prev_word = lower(substring_index(trim(get(segments, pos - 1)), " ", -1))
    next_word = lower(substring_index(trim(get(segments, pos + 1)), " ", 1))
    words = tokens(col("entity_norm"))

    def make_feature(prefix: str, *parts: Column) -> Column:
        return concat_ws(" ", lit(prefix), *parts)

    features = array(
        make_feature("before", prev_word),
        make_feature("after", next_word),
        make_feature("between", prev_word, next_word),
        make_feature("ends", element_at(words, -1)),
        make_feature("words", size(words)),
    )
    return candidates.select(
        *other_cols, "entity_norm", concat(features, words).alias("cues")
    )


def train_tagger(
    news: DataFrame, folder: str, rule: NameRule = NameRule()
) -> PipelineModel | None:
    """Fit and save a tagger. Return ``None`` if no span matches its article's name lists."""
    name_keys = [
        transform(
            split(column, ";"), lambda item: rule.key(extract_raw_name(item))
        ).alias(entity_type)
        for entity_type, column in NAME_LIST_COLUMNS.items()
    ]
    label_exprs = [
        when(array_contains(entity_type, col("entity_norm")), float(class_id))
        for entity_type, class_id in _CLASSES.items()
    ]
    spans = extract_candidate_spans(news.select("text_stub", *name_keys), rule)
    label = coalesce(*label_exprs, lit(0.0)).alias("label")
    examples = checkpoint(spans.groupBy("cues", label).count())
    if examples.filter(col("label") > 0).isEmpty():
        return None
    stages = [
        HashingTF(
            inputCol="cues", outputCol="features", numFeatures=1 << 15, binary=True
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=1e-4,
            standardization=False,
            maxIter=25,
        ),
    ]
    return fit_and_reload(stages, examples, folder)


def tag_names(
    model: PipelineModel, news: DataFrame, rule: NameRule = NameRule()
) -> DataFrame:
    """Return each article's distinct names and their types, without reading the name lists."""
    scored = model.transform(
        extract_candidate_spans(news.select("gkgrecordid", "text_stub"), rule)
    )
    probabilities = vector_to_array(col("probability"))
    name_scores = scored.groupBy("gkgrecordid", "entity_norm").agg(
        F.min(probabilities[0]).alias("doubt"),
        *(
            F.sum(zeroifnull(get(probabilities, class_id))).alias(class_name)
            for class_name, class_id in _CLASSES.items()
        ),
    )
    entity_type = when(col("org") > col("person"), "org").otherwise("person")
    return name_scores.filter(col("doubt") < 0.5).select(
        "gkgrecordid", "entity_norm", entity_type.alias("entity_type")
    )


def evaluate_tags(
    tags: DataFrame, news: DataFrame, rule: NameRule = NameRule()
) -> dict[str, float | None]:
    """Compute tagging metrics against the name-list entries found verbatim in their article."""
    join_keys = ["gkgrecordid", "entity_norm"]
    ground_truth = (
        extract_entity_mentions(news, rule, ("gkgrecordid", "text_stub"))
        .filter(contains("text_stub", trim_white_space(col("entity_raw"))))
        .groupBy(*join_keys)
        .agg(collect_set("entity_type").alias("listed_types"))
    )
    types_match = array_contains("listed_types", col("entity_type"))
    true_positives = count(types_match)
    n_predicted = count("entity_type")
    n_actual = count("listed_types")
    metrics = tags.join(ground_truth, join_keys, "full").agg(
        try_divide(true_positives, n_predicted).alias("precision"),
        try_divide(true_positives, n_actual).alias("recall"),
        try_divide(2 * true_positives, n_predicted + n_actual).alias("f1"),
        try_divide(count_if(types_match), true_positives).alias("type_accuracy"),
    )
    return metrics.first().asDict()


def train_and_tag(
    train_df: DataFrame, test_df: DataFrame, folder: str, rule: NameRule = NameRule()
) -> TrainingResult:
    """Train on ``train_df``, then tag ``test_df`` and evaluate against its name lists."""
    model = train_tagger(train_df, folder, rule)
    if model:
        tags = checkpoint(tag_names(model, test_df, rule))
    else:
        tags = create_empty_df(test_df.sparkSession, TAGS_SCHEMA)
    return save_training_metrics(tags, evaluate_tags(tags, test_df, rule), folder)
