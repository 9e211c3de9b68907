from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import documents, with_conflicting_columns
from tests.support import to_multiset

ENGLISH = "the quiet harbour town wakes early and the boats leave with the tide"
GERMAN = "die kleine stadt am hafen erwacht früh und die boote fahren mit der flut"
FOOTER = "all rights reserved by the made-up press"

CORPUS = [
    (1, f"{ENGLISH}\n{FOOTER}", "en", "a"),
    (2, f"{GERMAN}\n{FOOTER} house", "de", "b"),
    (3, ENGLISH, "en", "a"),
    (4, GERMAN.title(), "de", None),
    (5, None, "en", "a"),
    (6, "", None, None),
    (7, "1 2 3", "de", "b"),
    *[(8, "said twice with the same words", "en", None)] * 2,
    (None, "the longest of them all " * 40_000, None, "c"),
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    stage_outputs = []
    original_scratch_table = corpus_pipeline.scratch_table

    def capture_output(df):
        stage_outputs.append(original_scratch_table(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "scratch_table", capture_output)
    docs = with_conflicting_columns(documents(spark, CORPUS))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))

    language_filtered_df, cleaned_df, deduplicated_df, mixed_df = stage_outputs[:4]
    assert all(stage_df.columns == docs.columns for stage_df in stage_outputs[:4])
    assert to_multiset(language_filtered_df, "doc_id") == to_multiset(
        zip([1, 2, 3, 4, 8, 8, None])
    )
    assert to_multiset(cleaned_df, "doc_id") == to_multiset(zip([1, 2, 4, 8, 8, None]))
    assert cleaned_df.filter("doc_id = 2").select("text", "n_chars").first() == (
        GERMAN,
        len(GERMAN),
    )
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(zip([1, 2, 8, None]))
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 2,
        2: 2,
        8: 2,
        None: 1,
    }
    assert to_multiset(tokens_df, "doc_id") == to_multiset(mixed_df, "doc_id")
    assert all(
        len(row.token_ids) == 4 * row.n_tokens > 0 for row in tokens_df.collect()
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
