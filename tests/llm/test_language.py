from __future__ import annotations

from itertools import product
from zlib import crc32

import numpy as np
import pytest

from shiftlake.llm import queries
from shiftlake.llm.arrays import sizes_to_offsets
from shiftlake.llm.corpus import read_table
from shiftlake.llm.language import identify_languages, train_language_model
from shiftlake.llm.viterbi import find_best_paths
from tests.llm.texts import (
    SYLLABLES,
    collect_by_id,
    make_prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_prose(seed, 300, lang), lang) for lang in SYLLABLES for seed in range(5)
    ]
    return train_language_model(
        spark.createDataFrame([*rows, (None, "en"), ("ωω", None)], LABELLED_SCHEMA)
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    sizes = [6, 0, 1, 7, 3, 7, 0]
    penalty = 1.2
    scores = rng.normal(size=(9, 3))
    offsets = sizes_to_offsets(sizes)
    codes = rng.integers(9, size=sum(sizes))
    paths = find_best_paths(scores, codes, offsets, penalty)
    for start, end in zip(offsets, offsets[1:]):

        def score_path(path):
            path = np.array(path, int)
            return scores[codes[start:end], path].sum() - penalty * np.count_nonzero(
                np.diff(path)
            )

        best_score = max(map(score_path, product(range(3), repeat=end - start)))
        assert score_path(paths[start:end]) == pytest.approx(best_score)


@pytest.mark.parametrize("penalty", [0.5, 3.0, 40.0])
def test_viterbi_paths_are_independent_of_chunk_size(penalty):
    rng = np.random.default_rng(1)
    offsets = sizes_to_offsets([0, 500, 1, 0, 77, 14])
    scores = rng.normal(size=(50, 4))
    codes = rng.integers(50, size=offsets[-1])
    expected = find_best_paths(scores, codes, offsets, penalty).tolist()
    for chunk_size in (1, 7, 64):
        assert (
            find_best_paths(scores, codes, offsets, penalty, chunk_size).tolist()
            == expected
        )


def test_detects_language_spans_in_multilingual_text(spark, model):
    segments = [("en", 40), ("fr", 90), ("ru", 1), ("en", 30), ("uk", 30), ("ru", 30)]
    texts = [
        make_prose(90 + n, n_words, lang).rstrip(".,")
        for n, (lang, n_words) in enumerate(segments)
    ]
    loanword_text = f"{make_prose(7, 30)} éou {make_prose(8, 30)}"
    predictions = collect_by_id(
        identify_languages(
            table(spark, [loanword_text, "😀 " + " — ".join(texts)]), model
        )
    )
    assert [span.lang for span in predictions[0].spans] == ["en"]
    multilingual_row = predictions[1]
    assert [
        (span.lang, multilingual_row.text[span.start : span.end])
        for span in multilingual_row.spans
    ] == [(lang, text) for (lang, _), text in zip(segments, texts)]
    assert multilingual_row.lang_pred == "fr" and 0.3 < multilingual_row.score < 0.6


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    docs = with_conflicting_columns(odd_docs, "score", "spans", "lang_pred")
    rows = identify_languages(docs, model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1 and row.spans
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0.0, [])


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        spark.createDataFrame([("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    result = identify_languages(table(spark, ["same"]), tied_model)
    assert collect_sorted_rows(result, "lang_pred", "score") == [("a", 0.5)]


def test_empty_training_data_or_input(spark, no_docs, model):
    result = identify_languages(
        table(spark, ["some words", None]), train_language_model(no_docs)
    )
    assert collect_sorted_rows(result, "lang_pred") == [("und",), ("und",)]
    assert identify_languages(no_docs, model).collect() == []


def test_raises_when_max_languages_is_exceeded(odd_docs):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(odd_docs, max_languages=1)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.01")
    docs = read_table(spark, data_dir, "documents")
    predictions = collect_by_id(queries.document_languages(spark, data_dir))
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc_id].lang_pred == doc.lang
        for doc_id, doc in collect_by_id(docs).items()
        if predictions[doc_id].held_out
    ]
    assert np.mean(is_correct) > 0.98
