"""PII detection: find candidate spans by regex, validate them, and score them by context.

Detection is a single projection of built-in functions, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    ifnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from namesieve.llm.expressions import let
from namesieve.llm.rows import text_or_empty

# Context window size on each side of a span, and the score adjustments for keywords found in it.
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2


@dataclass(frozen=True)
class Detector:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: A Java regular expression whose leftmost, non-overlapping matches are candidates.
        confirm: Validator for a candidate. Invalid candidates are dropped, not shortened.
        score: Base confidence of a valid span, before context adjustments.
        support: Case-insensitive keywords that raise the score when found in the context window.
        doubt: Keywords that lower the score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()


def passes_luhn(number: Column) -> Column:
    """Check whether the digits of ``number`` end in a valid Luhn check digit."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(_extract_digits(number)), "").try_cast("array<int>")
    terms = transform(
        reversed_digits, lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d)
    )
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN has valid check digits (ISO 7064)."""
    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _extract_digits(number: Column) -> Column:
    return regexp_replace(number, "[^0-9]+", "")


def _has_digit_count_between(
    number: Column, min_digits: int, max_digits: int
) -> Column:
    return length(_extract_digits(number)).between(min_digits, max_digits)


def _is_card_number(number: Column) -> Column:
    return _has_digit_count_between(number, 14, 19) & passes_luhn(number)


def _is_ipv4_address(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


# The possessive quantifiers and lookbehinds do not change the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda address: lit(True),
        score=0.9,
        support=("email", "e-mail", "mail", "contact", "courriel", "correo"),
        doubt=("example", "placeholder"),
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirm=_is_ipv4_address,
        score=0.7,
        support=("ip", "address", "host", "server", "client", "login"),
        doubt=("version", "release", "build", "section"),
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        confirm=_is_card_number,
        score=0.8,
        support=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        doubt=("order", "tracking", "serial", "imei"),
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=lambda number: _has_digit_count_between(number, 10, 15),
        score=0.7,
        support=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        doubt=("sum", "total", "balance"),
    ),
    Detector(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=lambda iban: (length(iban) >= 15) & passes_mod_97(iban),
        score=0.8,
        support=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    # SSNs have no checksum, so they need a supporting keyword to reach the default threshold.
    Detector(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=lambda number: ~number.rlike("^(000|666|9)|-00-|-0000"),
        score=0.3,
        support=("ssn", "social security"),
    ),
)


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Add a ``pii`` column listing the PII spans detected in ``text``.

    Each span has a ``kind``, ``start``, ``end`` and ``score``. Offsets are zero-based code points,
    and ``end`` is exclusive. Spans are sorted by start, then by the order of ``detectors``; spans
    of different kinds may overlap. At the default ``min_score``, negative context alone never
    filters out an email, IP address, card, phone number or IBAN.

    Each row is processed independently on its full text. Null or empty text yields no spans,
    duplicate rows are preserved, and an existing ``pii`` column is replaced.
    """
    text = text_or_empty("text")
    candidates = concat(
        *(
            _find_candidate_spans(text, detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    spans = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    fields = ("kind", "start", "end", "score")
    return docs.withColumn(
        "pii",
        transform(spans, lambda span: struct(*(span[f].alias(f) for f in fields))),
    )


def _find_candidate_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return all candidate spans for one detector, with a null score where validation fails."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            _prefix_sums(lengths),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                _score_match(detector, gaps[i], matches[i], gaps[i + 1]).alias("score"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), build_spans_or_empty)


def _score_match(
    detector: Detector, before: Column, match: Column, after: Column
) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, context_chars), left(after, context_chars))
    score = lit(detector.score)
    for keywords, delta in (
        (detector.support, POSITIVE_CONTEXT_BONUS),
        (detector.doubt, -NEGATIVE_CONTEXT_PENALTY),
    ):
        if keywords:
            keyword_regex = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
            score += when(
                context.rlike(rf"(?iU)\b(?:{keyword_regex})\b"), delta
            ).otherwise(0.0)
    return when(detector.confirm(match), F.round(least(score, lit(1.0)), 6))


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array with a Hillis-Steele scan.

    Appending one sum at a time would take quadratic time.
    """

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            sums, lambda total, i: total + ifnull(get(sums, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
        )

    return let(numbers, scan)
