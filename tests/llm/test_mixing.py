from __future__ import annotations

import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlake.llm import queries
from shiftlake.llm.mixing import Marginal, Mixture, vocabulary_topic
from tests.llm.texts import make_prose, write_tables, table, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows

TARGETS = {
    "topic": {0: 0.5, 1: 0.5},
    "lang": {"en": 0.6, "fr": 0.3, None: 0.1},
    "source": {"web": 0.4, "books": 0.4, "news": 0.2},
}
MIXTURE = Mixture(
    tuple(Marginal(*target) for target in TARGETS.items()), 0.2, tolerance=1e-4
)


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "news", "spam"], [12, 4, 3, 1])[0]
        lang = rng.choices(["en", "fr", None], [8 if source == "web" else 4, 3, 1])[0]
        rows.append((doc_id, source, lang, int(rng.random() < 0.4), rng.randint(1, 99)))
    schema = "doc_id long, source string, lang string, topic int, tokens int"
    return with_conflicting_columns(
        spark.createDataFrame(rows, schema), "draw", "value_0", "sampled"
    )


def test_probabilities_match_reference_raking_and_sample_meets_targets(docs):
    pdf = MIXTURE.calibrate(docs, "tokens").toPandas().fillna({"lang": "none"})
    token_budget = 0.2 * pdf.tokens.sum()
    raked_tokens = pdf.tokens.astype(float)
    target_shares = TARGETS | {
        "lang": {lang or "none": share for lang, share in TARGETS["lang"].items()}
    }
    for column in list(TARGETS) * 50:
        target_tokens = pdf[column].map(target_shares[column]).fillna(0) * token_budget
        raked_tokens *= (
            target_tokens / raked_tokens.groupby(pdf[column]).transform("sum")
        ).fillna(0)
    np.testing.assert_allclose(pdf.probability, raked_tokens / pdf.tokens, atol=1e-4)
    for column in TARGETS:
        sampled_shares = pdf[pdf.sampled].groupby(column).tokens.sum() / token_budget
        assert sampled_shares.to_dict() == pytest.approx(
            target_shares[column], abs=0.03
        )


def test_sample_is_deterministic_across_plans_and_preserves_rows(docs, request):
    mixture = Mixture((Marginal("source", exponent=0.5),), 0.3)
    sampled_df = mixture.sample(docs, "tokens")
    assert sampled_df.schema == docs.schema and sampled_df.exceptAll(docs).isEmpty()
    sampled_ids = collect_sorted_rows(sampled_df, "doc_id")
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(mixture.sample(docs.repartition(5), "tokens"), "doc_id")
        == sampled_ids
    )


def test_source_below_token_target_is_fully_sampled(spark):
    rows = [(1, "small", 10), (2, "large", 990), (3, "void", None), (4, "void", -5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    calibrated_df = Mixture((Marginal("source", exponent=0),), 0.5).calibrate(
        docs, "tokens"
    )
    probabilities = [
        probability
        for _, probability in collect_sorted_rows(
            calibrated_df, "doc_id", "probability"
        )
    ]
    assert probabilities == pytest.approx([1, 250 / 990, 0, 0])


def test_raises_when_calibration_does_not_converge(docs):
    with pytest.raises(ArithmeticError):
        replace(MIXTURE, max_sweeps=1).calibrate(docs, "tokens")


def test_texts_with_the_same_long_words_share_a_topic(spark):
    texts = [make_prose(seed, 100) for seed in range(40)]
    reordered_texts = [
        " ".join(sorted(text.upper().split())) + " an extra" for text in texts
    ]
    topics = table(spark, [*texts, *reordered_texts, None]).select(
        "doc_id", vocabulary_topic()
    )
    topics = [topic for _, topic in collect_sorted_rows(topics)]
    assert topics[:40] == topics[40:80] and len(set(topics)) > 4 and topics[-1] == 0


def test_query_preserves_edge_case_rows_and_avoids_python_udfs(
    spark, odd_docs, tmp_path
):
    docs = with_conflicting_columns(odd_docs, "topic", "probability")
    result = queries.source_mixture(spark, write_tables(tmp_path, documents=docs))
    assert result.where(F.col("probability").between(0, 1)).count() == docs.count()
    assert not re.search("Python|Arrow|Pandas|RDD", get_query_plan(result))


def test_empty_input(spark, no_docs, tmp_path):
    assert (
        queries.source_mixture(
            spark, write_tables(tmp_path, documents=no_docs)
        ).collect()
        == []
    )
