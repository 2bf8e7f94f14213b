from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import regex

from shiftlake.llm import queries
from shiftlake.llm.arrays import sizes_to_offsets
from shiftlake.llm.block_max import BlockMaxIndex, SparseVectors
from shiftlake.llm.corpus import in_fold, read_table
from shiftlake.llm.toxicity import train_toxicity_model, score_toxicity
from shiftlake.llm.words import WordIndex
from tests.llm.texts import (
    collect_by_id,
    make_prose,
    write_tables,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic words that stand in for real insults.
INSULTS = ["zob", "kuz", "gykk", "vuzzle"]


def to_sparse(dense: np.ndarray) -> SparseVectors:
    row_ids, term_ids = np.nonzero(dense)
    return SparseVectors(
        sizes_to_offsets((dense > 0).sum(axis=1)), term_ids, dense[row_ids, term_ids]
    )


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            [
                make_prose(n, 60),
                *rng.choices(INSULTS, k=rng.randint(1, 3) * (n % 4 == 0)),
            ]
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        table(spark, texts), "label", "counts", "content"
    )
    return texts, train_toxicity_model(
        docs_df.union(docs_df), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_index_matches_brute_force_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 9, (2_000, 40)) * (rng.random((2_000, 40)) < 0.06) / 8
    index = BlockMaxIndex(to_sparse(dense), 40, block_rows=8)
    scored_blocks = []
    score_fn = index._score
    monkeypatch.setattr(
        index, "_score", lambda *args: scored_blocks.extend(args[0]) or score_fn(*args)
    )
    for query_id in range(200):
        dot_products = dense @ dense[query_id]
        top_k = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row] > 0
        ]
        row_ids, scores = index.nearest(*to_sparse(dense)[query_id], 5)
        assert (row_ids.tolist(), scores.tolist()) == (
            top_k,
            dot_products[top_k].tolist(),
        )
    assert len(scored_blocks) < 0.3 * 200 * 250


def test_batch_search_matches_brute_force_with_frequent_terms(monkeypatch):
    rng = np.random.default_rng(1)
    dense = (
        rng.integers(1, 9, (2_000, 60))
        * (rng.random((2_000, 60)) < 1 / np.arange(1, 61))
        / 8
    )
    index = BlockMaxIndex(to_sparse(dense), 60, block_rows=8)
    scored_blocks = []
    score_fn = index._score
    monkeypatch.setattr(
        index, "_score", lambda *args: scored_blocks.extend(args[0]) or score_fn(*args)
    )
    neighbors = index.nearest_of_each(to_sparse(dense[:200]), 5)
    for dot_products, (row_ids, scores) in zip(
        dense[:200] @ dense.T, neighbors, strict=True
    ):
        top_k = np.argsort(-dot_products, kind="stable")[:5]
        assert (row_ids.tolist(), scores.tolist()) == (
            top_k.tolist(),
            dot_products[top_k].tolist(),
        )
    assert len(scored_blocks) < 0.5 * 200 * 250


def test_search_prunes_other_languages_despite_shared_frequent_term(monkeypatch):
    rng = np.random.default_rng(2)
    language_mask = rng.integers(0, 3, (3_000, 1)) == np.arange(90) // 30
    dense = (
        rng.integers(1, 9, (3_000, 90))
        * (rng.random((3_000, 90)) < 0.6)
        * language_mask
        / 8
    )
    dense[:, 0] = 1 / 8
    index = BlockMaxIndex(to_sparse(dense), 90, block_rows=30)
    scored_blocks = []
    score_fn = index._score
    monkeypatch.setattr(
        index, "_score", lambda *args: scored_blocks.extend(args[0]) or score_fn(*args)
    )
    neighbors = index.nearest_of_each(to_sparse(dense[:200]), 5)
    for dot_products, (row_ids, scores) in zip(
        dense[:200] @ dense.T, neighbors, strict=True
    ):
        top_k = np.argsort(-dot_products, kind="stable")[:5]
        assert (row_ids.tolist(), scores.tolist()) == (
            top_k.tolist(),
            dot_products[top_k].tolist(),
        )
    assert len(scored_blocks) < 0.4 * 200 * 100


@pytest.mark.parametrize("count", [3, 60_000, 70_000])
@pytest.mark.parametrize("step", [2.0**-16, 2.0**-35])
def test_index_resolves_score_differences_below_its_weight_precision(count, step):
    rng = np.random.default_rng(3)
    weights = 1 + step * rng.integers(-500, 500, (count, 30))
    dense = weights * (rng.random((count, 30)) < 1 / np.arange(2, 32))
    query_vectors = (rng.random((40, 30)) < 0.1) * 1.0
    neighbors = BlockMaxIndex(to_sparse(dense), 30).nearest_of_each(
        to_sparse(query_vectors), 5
    )
    for dot_products, (row_ids, scores) in zip(
        (query_vectors @ dense.T).round(12), neighbors, strict=True
    ):
        top_k = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row] > 0
        ]
        assert (row_ids.tolist(), scores.tolist()) == (
            top_k,
            dot_products[top_k].tolist(),
        )


def test_word_index_handles_hash_collisions(monkeypatch):
    def hash_by_length(words):
        return np.array([len(word) for word in words.to_pylist()], np.uint64)

    vocabulary = pa.array(["ab", "cd", "é", "fgh"])
    query_words = pa.array(["cd", "x", "ab", "é", "long"])
    assert WordIndex(vocabulary).places(query_words).tolist() == [1, -1, 0, 2, -1]
    monkeypatch.setattr("shiftlake.llm.words._word_hashes", hash_by_length)
    assert WordIndex(vocabulary).places(query_words).tolist() == [1, -1, 0, 2, -1]


def test_evidence_matches_exact_cosine_similarity_with_corpus_wide_idf(spark, corpus):
    texts, model = corpus
    terms = model.vocabulary.terms.to_pylist()
    assert set(terms) == {*INSULTS, "vuzz-"}

    term_counts = [
        Counter(tokenize(text) + ["vuzz-"] * text.count("vuzzle")) for text in texts
    ]
    doc_freq = Counter(term for counts in term_counts for term in counts)
    train_terms = set().union(*term_counts[:240])

    def compute_g_statistic(term):
        contingency = Counter((term in term_counts[n], n % 4 == 0) for n in range(240))
        row_totals, col_totals = (
            Counter(cell[axis] for cell in contingency.elements()) for axis in (0, 1)
        )
        return 2 * sum(
            n * math.log(240 * n / (row_totals[i] * col_totals[j]))
            for (i, j), n in contingency.items()
        )

    def compute_boosted_idf(term):
        idf = 1 + math.log(
            601 / (1 + (2 * doc_freq[term] if term in train_terms else 1))
        )
        return idf * (1 + compute_g_statistic(term)) if term in terms else idf

    def to_tfidf_vector(counts):
        weights = {
            term: (1 + math.log(n)) * compute_boosted_idf(term)
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = list(map(to_tfidf_vector, term_counts))
    for row in score_toxicity(table(spark, texts[240:]), model).collect():
        query_vector = vectors[240 + row.doc_id]
        similarities = [
            round(sum(w * v.get(t, 0) for t, w in query_vector.items()), 12)
            for v in vectors[:240]
        ]
        top_k = sorted(
            (n for n in range(240) if similarities[n]), key=lambda n: -similarities[n]
        )[:15]
        expected = [(n, int(n % 4 == 0), similarities[n]) for n in top_k]
        assert [tuple(neighbor) for neighbor in row.evidence] == expected
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)


def test_text_without_discriminative_terms_matches_its_duplicate(spark, corpus):
    texts, model = corpus
    evidence = score_toxicity(table(spark, [texts[7]]), model).first().evidence
    assert len(evidence) == 15 and tuple(evidence[0]) == (7, 0, 1.0)


def test_training_examples_reuse_cached_search_results(corpus):
    texts, model = corpus
    query_texts = pa.array([*texts[230:250], f"{texts[0]} unheard", ""])
    expected = replace(model, answered={}).score(query_texts)
    search_fn = model.index.nearest_of_each
    with mock.patch.object(model.index, "nearest_of_each", wraps=search_fn) as spy:
        actual = model.score(query_texts)
    assert len(spy.call_args.args[0]) == 12
    assert actual["evidence"] == expected["evidence"]
    assert actual["score"].tolist() == expected["score"].tolist()


def test_edge_cases_score_low_and_unseen_insult_variants_score_high(
    spark, corpus, odd_docs
):
    docs_df = with_conflicting_columns(odd_docs, "score", "evidence")
    scored_rows = score_toxicity(docs_df, corpus[1]).collect()
    assert len(scored_rows) == docs_df.count()
    train_word_sets = [set(tokenize(text)) for text in corpus[0][:240]]
    for row in scored_rows:
        words = set(tokenize(row.text))
        candidate_ids = {
            n for n, train_words in enumerate(train_word_sets) if train_words & words
        }
        assert 0 < row.score < 0.1 and len(row.evidence) == min(15, len(candidate_ids))
        assert {neighbor.doc_id for neighbor in row.evidence} <= candidate_ids
    toxic_df = table(spark, [make_prose(1, 30_000) + " VUZZLES!"])
    assert score_toxicity(toxic_df, corpus[1]).first().score > 0.9


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark, corpus):
    texts = corpus[0] + [f"{make_prose(999, 200)} zob {n}" for n in range(100)]
    labels = [(n, int(n % 4 == 0 or n >= 300)) for n in range(400)]
    model = train_toxicity_model(
        table(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert set(model.vocabulary.terms.to_pylist()) == {*INSULTS, "vuzz-"}


def test_learns_shortest_stem_that_separates_insults_from_benign_words(spark):
    # Synthetic words: "blorfin" is benign, and each variant of the insult "blorfax" occurs once.
    texts = [
        f"{make_prose(n, 40)} blorfin {f'blorfax{n}' * (n % 4 == 0)}"
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = train_toxicity_model(table(spark, texts), labels_df)
    assert model.vocabulary.terms.to_pylist() == ["blorfa-"]
    rows_by_id = collect_by_id(
        score_toxicity(table(spark, ["you blorfaxing one", "a blorfinch"]), model)
    )
    assert rows_by_id[0].score > 0.9 > 0.1 > rows_by_id[1].score


def test_handles_empty_labels_and_documents(spark, odd_docs, no_docs):
    model = train_toxicity_model(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert {row.score for row in score_toxicity(odd_docs, model).collect()} == {0.5}
    assert score_toxicity(no_docs, model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = queries.toxicity_scores(spark, data_dir)
    held_out_rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) > 0.93

    train_labels_dir = write_tables(
        tmp_path, documents=docs_df, labels=labels_df.filter(~in_fold(0, 5))
    )
    assert collect_by_id(
        queries.toxicity_scores(spark, train_labels_dir)
    ) == collect_by_id(scored_df)
    assert len(collect_sorted_rows(scored_df, "doc_id")) == docs_df.count()
