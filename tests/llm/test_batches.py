"""Test that a batch function's result for each text is independent of the rest of the batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftlake.llm import (
    language,
    quality_rules,
    simhash,
    tasks,
    text_statistics,
    toxicity,
)
from shiftlake.llm.arrays import build_struct_lists
from shiftlake.llm.words import character_table

TEXTS = st.lists(
    st.text(" \n\tabAé#я語😀́1", max_size=40) | st.text(), min_size=1, max_size=6
)
LANGUAGES = language.LanguageModel(
    ("a", "b"),
    np.random.default_rng(0).integers(-9, 9, (2, language._BUCKETS)).astype(float),
    np.ones((len(language._CHARACTER_CLASSES) + 1, 2), bool),
    character_table(*language._CHARACTER_CLASSES),
)
KINDS = character_table(*text_statistics.CHARACTER_KINDS.values())
TERMS = toxicity.Vocabulary(
    pa.array(["a", "b", "é"], pa.large_string()), character_table(r"\p{L}")
)


def term_counts(texts: pa.Array) -> dict:
    counts = TERMS.counts(texts)
    return {
        "counts": build_struct_lists(
            counts.offsets, term=counts.terms, uses=counts.weights
        )
    }


FUNCTIONS = {
    "rules": lambda texts: quality_rules._compute_metrics(
        texts, quality_rules.QualityRules(chunk_bytes=8)
    ),
    "features": lambda texts: {
        "features": text_statistics.features(texts, KINDS).tolist()
    },
    "fingerprints": lambda texts: simhash._compute_fingerprints(texts, 4),
    "languages": lambda texts: language._identify_batch(texts, LANGUAGES, 2.0),
    "terms": term_counts,
}


@pytest.mark.parametrize("name", FUNCTIONS)
@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_batch_results_match_single_row_results(name, texts):
    def process_batch(batch: list[str]) -> list[dict]:
        return pa.table(FUNCTIONS[name](pa.array(["cut off", *batch])[1:])).to_pylist()

    assert process_batch(texts) == [
        row for text in texts for row in process_batch([text])
    ]


def test_slice_batch_splits_by_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 100)
    texts = ["x" * size for size in (10, 500, 0, 30, 30, 30, 30, 200)]
    chunks = list(tasks.slice_batch(pa.array(texts)))
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)
