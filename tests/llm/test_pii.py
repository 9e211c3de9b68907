"""Every address, number and account here is made up for the tests or a published test value."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq

from namesieve.llm import queries
from namesieve.llm.pii import find_personal_data
from tests.llm.support import documents, get_plan_text, with_conflicting_columns
from tests.support import to_multiset


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **options):
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    return [[tuple(span) for span in row.pii] for row in sorted(rows)]


def test_detection_matches_reference_rules_on_random_texts(spark):
    fragments = [
        *"..@@+-  ()01259aZ_😀é\n",
        "a@b.co",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "99999999999.1.1.1"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    expected = [reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert [
        [span[:3] for span in spans] for spans in detect_spans(spark, texts)
    ] == expected


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        "Konto DE89370400440532013000.": [("iban", 6, 28, 1.0)],
        "4111111111111111": [("card", 0, 16, 0.8)],
        "4111111111111112": [],
        "4111111111111111 (VISA)": [("card", 0, 16, 1.0)],
        "discard 4111111111111111": [("card", 8, 24, 0.8)],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
        "123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.6)],
        "SSN: 000-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
    }
    assert detect_spans(spark, cases) == list(cases.values())
    assert detect_spans(spark, ["version 1.2.3.4"], min_score=0.6) == [[]]


def test_long_runs_and_many_spans_take_linear_time(spark):
    long_runs = [
        "7" * 300_000,
        "1-" * 100_000,
        "a" * 500_000 + " @",
        "+1" + "(" * 100_000,
    ]
    long_email = "a@b" + ".c" * 100_000
    repeated_emails = "é a@b.co " * 20_000
    *long_run_spans, long_email_spans, repeated_email_spans = detect_spans(
        spark, [*long_runs, long_email, repeated_emails]
    )
    assert long_run_spans == [[]] * 4 and long_email_spans == [
        ("email", 0, len(long_email), 0.9)
    ]
    assert [span[:3] for span in repeated_email_spans] == reference_spans(
        repeated_emails
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, None), (1, ""), *[(2, "a@b.co")] * 2])
    )
    result_df = find_personal_data(docs)
    assert result_df.columns == docs.columns
    assert sorted(len(row.pii) for row in result_df.collect()) == [0, 0, 1, 1]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_query_matches_reference_rules_in_one_native_pass(spark, data_root, capsys):
    def compute_expected_row(doc):
        spans = reference_spans(doc["text"])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        return (
            doc["doc_id"],
            *counts,
            sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    result_df = queries.personal_data_spans(spark, f"{data_root}/sf0.01")
    plan = get_plan_text(result_df, capsys)
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 6
    )
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()
    assert to_multiset(result_df) == to_multiset(map(compute_expected_row, docs))
