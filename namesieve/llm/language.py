"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-versus-one linear support vector machines (SVMs) over hashed byte
n-grams. Each second-stage classifier is trained on only two related languages, so it learns the
features that distinguish them. Each classifier is trained in its own task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from namesieve.llm.expressions import sliced_udf
from namesieve.llm.rows import text_or_empty, pack_rows, unpack_rows
from namesieve.operators.ranking import top_per_group
from namesieve.runtime import checkpoint, partition_by, repartition_for_compute

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "austronesian": "id jv ms su tl",
}

MAX_LANGUAGES = 120

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_LETTER_PATTERN = r"\pL"
_SVM_PENALTY = 4.0
_EPOCHS = 12
# Maps a margin of 1, where the hinge loss reaches zero, to 98% confidence.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``languages`` by family and the weights of each pairwise classifier.

    ``contests`` maps ``(family, first_class, second_class)`` to a classifier's weights. The family
    is None for classifiers that compare two families.
    """

    languages: dict[str, list[str]]
    contests: dict[tuple[str | None, str, str], np.ndarray]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and len(valid_indices):
            features = _extract_ngram_features(texts.take(valid_indices))
            families, family_scores = self._vote(None, [*self.languages], features)
            for family, members in self.languages.items():
                rows = np.flatnonzero(families == family)
                labels[valid_indices[rows]], language_scores = self._vote(
                    family, members, features[rows]
                )
                scores[valid_indices[rows]] = family_scores[rows] * language_scores
        columns = [pa.array(labels, pa.string()), pa.array(scores.round(6))]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    def _vote(
        self, family: str | None, classes: list[str], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its minimum pairwise probability.

        Ties are broken by the highest minimum probability.
        """
        votes = np.zeros((len(features), len(classes)))
        min_probs = np.ones_like(votes)
        for pair in combinations(range(len(classes)), 2):
            margin = (
                features @ self.contests[family, classes[pair[0]], classes[pair[1]]]
            )
            first_prob = (1 + np.tanh(_MARGIN_SLOPE * margin / 2)) / 2
            for class_idx, prob in zip(pair, (first_prob, 1 - first_prob)):
                votes[:, class_idx] += prob > 0.5
                min_probs[:, class_idx] = np.minimum(min_probs[:, class_idx], prob)
        predicted = np.argmax(votes + min_probs / 2, axis=1)
        return (
            np.array(classes, object)[predicted],
            min_probs[np.arange(len(predicted)), predicted],
        )


def train_language_model(
    labelled: DataFrame,
    max_examples: int = 1500,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    Args:
        max_examples: Maximum training texts per class for each pairwise classifier. Texts are
            deduplicated and sampled by hash, so duplicates and row order do not affect the model.
        families: The space-separated labels of each family.

    Rows with no label or no letters are ignored. If no rows remain, the model has no languages.
    """
    valid_rows = labelled.select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    ).filter((col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN))
    hashed = valid_rows.withColumn(
        "lot", shiftrightunsigned(xxhash64("text"), 11) / 2**53
    )
    counts = hashed.groupBy("lang").agg(approx_count_distinct("lot"))
    label_counts = dict(counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"one model tells at most {MAX_LANGUAGES} languages apart")

    family_by_label = {
        label: name for name, labels in families.items() for label in labels.split()
    }
    languages: dict[str, list[str]] = {}
    for label in label_counts:
        languages.setdefault(family_by_label.get(label, label), []).append(label)
    if len(label_counts) < 2:
        return LanguageModel(languages, {})

    # Sample by hash first so that only about the required number of texts is shuffled.
    fractions = {
        label: 1.25 * max_examples / max(count, 1)
        for label, count in label_counts.items()
    }
    fraction_map = create_map(
        *(lit(part) for entry in fractions.items() for part in entry)
    )
    sampled = repartition_for_compute(
        hashed.filter(col("lot") < fraction_map[col("lang")]).distinct(), "lot"
    )
    featurise = sliced_udf(
        lambda batch: pa.array([*_extract_ngram_features(batch)]), "array<float>"
    )
    training_data = checkpoint(
        sampled.select("lang", "lot", featurise("text").alias("features"))
    )
    return LanguageModel(
        languages, _train_pairwise_classifiers(training_data, languages, max_examples)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` from 0 to 1, using only the full ``text``.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no
    languages. Ties go to the first label. All rows are preserved, including duplicates, and input
    columns with the same name as an output column are replaced.
    """
    predict = sliced_udf(
        model.predict, "lang string, score double"
    ).asNondeterministic()
    predictions = pack_rows(docs, verdict=predict(text_or_empty("text")))
    return unpack_rows(
        predictions, lang_pred=col("verdict.lang"), score=col("verdict.score")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    Text in a script not seen in training scores about 0.25, or 0.5 in each stage. A model with no
    languages only rejects text that has no letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty("text").rlike(_LETTER_PATTERN))
    predictions = identify_language(pack_rows(docs, text=text_or_empty("text")), model)
    return unpack_rows(
        predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def _train_pairwise_classifiers(
    training_data: DataFrame, languages: dict[str, list[str]], max_examples: int
) -> dict:
    """Fit SVM weights for each pair of families and each pair of languages within a family."""
    classifier_keys = [(None, *pair) for pair in combinations(languages, 2)]
    for family, members in languages.items():
        classifier_keys += [(family, *pair) for pair in combinations(members, 2)]
    assignment_rows = [
        (classifier_id, sign, label)
        for classifier_id, (family, *classes) in enumerate(classifier_keys)
        for sign, class_name in zip((1, -1), classes)
        for label in (languages[class_name] if family is None else [class_name])
    ]
    assignments = training_data.sparkSession.createDataFrame(
        pa.table([*zip(*assignment_rows)], ["contest", "sign", "lang"])
    )
    examples = top_per_group(
        training_data.join(broadcast(assignments), "lang"),
        ["contest", "sign"],
        ["lot", "lang"],
        max_examples,
    )
    grouped = partition_by(examples, "contest").groupBy("contest")
    weights = grouped.applyInArrow(
        _fit_linear_svm, "contest long, weights array<double>"
    ).toArrow()
    return {
        classifier_keys[classifier_id.as_py()]: coefficients.values.to_numpy()
        for classifier_id, coefficients in zip(*weights.columns)
    }


def _fit_linear_svm(contest: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        contest, [("lot", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    features = [row.values.to_numpy() for row in contest["features"]]
    signs = contest["sign"].to_pylist()
    # Balance the classes by penalising errors on the minority class more heavily.
    regularisation = {
        sign: signs.count(sign) / (len(signs) * _SVM_PENALTY) for sign in (1, -1)
    }
    weights = np.zeros(_NUM_FEATURES)
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(order):
            row, sign = features[i], signs[i]
            gradient = sign * (weights @ row) - 1 + regularisation[sign] * duals[i]
            if step := max(-gradient / (1 + regularisation[sign]), -duals[i]):
                duals[i] += step
                weights += step * sign * row
    return pa.table({"contest": contest["contest"][:1], "weights": [weights]})


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative n-gram frequencies.

    Text is lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    encoded = [
        b" %b " % text for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_ids = np.repeat(np.arange(len(encoded), dtype=np.uint32), [*map(len, encoded)])
    is_letter = (data > 127) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.append(
        True, is_letter[:-1] | (text_ids[1:] != text_ids[:-1])
    )
    data = np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask]
    text_ids = text_ids[keep_mask]

    counts = np.zeros(len(encoded) * _NUM_FEATURES, np.float32)
    hashes = np.zeros(len(data), np.uint32)
    for offset in range(min(_MAX_NGRAM_LENGTH, len(data))):
        hashes = (hashes[: len(data) - offset] + data[offset:]) * np.uint32(0x9E3779B1)
        flat_indices = text_ids[offset:] << _FEATURE_BITS | hashes >> (
            32 - _FEATURE_BITS
        )
        same_text = text_ids[offset:] == text_ids[: len(hashes)]
        counts += np.bincount(flat_indices[same_text], minlength=len(counts))
    counts = counts.reshape(-1, _NUM_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))
