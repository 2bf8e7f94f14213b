from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import zstandard

from shiftlake.llm import queries
from shiftlake.llm.boosting import Boosting
from shiftlake.llm.corpus import sample_labelled_texts, read_table
from shiftlake.llm.quality_model import train_quality_model, score_quality
from shiftlake.llm.quality_rules import assess_quality, apply_quality_rules
from tests.llm.texts import collect_by_id, make_prose, table, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows, sample_data_dir


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_random_text(n_words: int) -> str:
    """Generate synthetic, deliberately high-entropy text for testing."""
    rng = random.Random(n_words)
    return " ".join(
        "".join(rng.choices(string.printable[:94], k=20)) for _ in range(n_words)
    )


def make_boilerplate(n_lines: int) -> str:
    return "\n".join(
        f"https://shop.example/catalogue/page/item?id={n}" for n in range(n_lines)
    )


def test_counts_match_reference_implementation(spark, odd_docs):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab é#<\n\n  \r", k=rng.randint(0, 300)))
        for _ in range(300)
    ]
    docs = with_conflicting_columns(
        odd_docs.union(table(spark, texts)), "kept", "n_words", "reason"
    )
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    rows = assess_quality(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        data = (row.text or "").encode()
        assert tuple(row[name] for name in columns) == reference_counts(row.text or "")
        assert row.compression_ratio == (
            len(zstandard.compress(data)) / len(data) if data else 1
        )
        assert not (row.kept and row.base_failed)


def test_each_rule_reports_its_rejection_reason(spark):
    unique_words = [f"{word}{n}" for n, word in enumerate(make_prose(1, 50).split())]
    cases = [
        *((make_prose(n_words, n_words), None) for n_words in (50, 500, 50_000)),
        (" ".join(unique_words[:45] + unique_words[:15]), None),
        (" ".join(unique_words[:45] + unique_words[:16]), "repeated_words"),
        (make_prose(1, 49), "too_short"),
        (None, "too_short"),
        (make_boilerplate(200), "repetitive"),
        (make_random_text(200), "incompressible"),
        (make_boilerplate(200) + make_random_text(400), "bad_chunks"),
    ]
    assessed_df = assess_quality(table(spark, [text for text, _ in cases]))
    assert collect_sorted_rows(assessed_df, "doc_id", "reason", "kept") == [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]


def test_filter_preserves_rows_and_evaluates_udf_once(spark):
    docs = with_conflicting_columns(table(spark, [make_prose(1, 99), "short"]), "kept")
    filtered_df = apply_quality_rules(docs)
    assert filtered_df.collect() == docs.filter("doc_id = 0").collect()
    assert len(re.findall(r"\) ArrowEvalPython", get_query_plan(filtered_df))) == 1


def test_invalid_utf8_bytes_count_as_characters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS STRING) AS text")
    assert collect_sorted_rows(assess_quality(docs), "n_words", "word_chars") == [
        (2, 3)
    ]


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3_000, 4)).astype(np.float32)
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.2)).astype(int)
    model = Boosting().fit(samples[:2_000], labels[:2_000])
    probabilities = model.probabilities(samples[2_000:])
    assert ((probabilities >= 0.5) == labels[2_000:]).mean() > 0.97
    for sample, probability in zip(samples[2_000:2_020], probabilities):
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.01")
    scores = collect_by_id(queries.quality_scores(spark, data_dir))
    labels = [row for row in read_table(spark, data_dir, "labels").collect()]
    is_correct = [
        scores[r.doc_id].predicted == r.quality
        for r in labels
        if scores[r.doc_id].held_out
    ]
    assert len(scores) == read_table(spark, data_dir, "documents").count()
    assert np.mean(is_correct) > 0.96


def test_scores_all_rows_with_edge_case_documents_and_labels(spark, odd_docs):
    labels = [(n, int(n > 10)) for n in range(30)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (12, 0),
    ]
    docs = with_conflicting_columns(odd_docs, "score", "label", "features")
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == docs.count() and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


def test_empty_training_data_or_input(spark, odd_docs, no_docs):
    model = train_quality_model(
        no_docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert (
        score_quality(no_docs, model).collect()
        == assess_quality(no_docs).collect()
        == []
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = table(spark, ["text"] * 900)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    first_df, second_df = (
        sample_labelled_texts(docs, labels.repartition(n), "quality", 50)
        for n in (1, 5)
    )
    assert len(collect_sorted_rows(first_df)) == 50 and collect_sorted_rows(
        first_df
    ) == collect_sorted_rows(second_df)
