"""Identify the language of each text and of each span within mixed-language texts.

A word is a run of letters in a single script. The script determines the candidate languages,
character n-grams score the word for each candidate, and the Viterbi algorithm selects the language
sequence with the highest total score after subtracting a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import (
    factorize,
    offsets_to_parent_indices,
    reduce_lists,
    run_offsets,
    build_struct_lists,
)
from shiftlake.llm.corpus import sanitize_text
from shiftlake.llm.tasks import add_columns, slice_batch, share
from shiftlake.llm.viterbi import find_best_paths
from shiftlake.llm.words import Characters, TextSegments, character_table

UNDETERMINED = "und"
# Recognized Unicode scripts. Letters from all other scripts share one fallback class.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya "
    "Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic "
    "Khmer Mongolian Hiragana Katakana Han"
).split()
_CHARACTER_CLASSES = (
    r"\p{M}",
    *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in SCRIPTS),
    r"\p{L}",
)
_COMBINING_MARK_CLASS = 1
_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
# Each language's count vector holds n-gram counts per bucket, followed by word counts per script.
_BUCKETS = 2**_BUCKET_BITS
_COUNTERS = _BUCKETS + len(_CHARACTER_CLASSES) + 1
_POOLED_SHARE = 0.02
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram weights ``log_odds[language, bucket]`` and a ``written_in[script, language]`` mask."""

    languages: tuple[str, ...]
    log_odds: np.ndarray
    written_in: np.ndarray
    script_table: np.ndarray


def train_language_model(
    docs: DataFrame, min_script_share: float = 0.03, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram and script counts of all texts with a non-null ``lang``.

    A language is a candidate for any script used by at least ``min_script_share`` of its words.
    The model needs 0.5 MB per language, so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = tuple(sorted(row.lang for row in language_rows))
    script_table = character_table(*_CHARACTER_CLASSES)

    count_partition = partial(
        _count_ngrams_and_scripts, languages=languages, script_table=script_table
    )
    partial_counts = labelled.mapInArrow(count_partition, "counter long, count long")
    totals = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((max(len(languages), 1), _COUNTERS), np.float32)
    counts.flat[totals["counter"].to_numpy()] = totals["count"].to_numpy()

    ngram_freqs = _normalize_rows(counts[:, :_BUCKETS])
    script_freqs = _normalize_rows(counts[:, _BUCKETS:])
    # Smooth towards the pooled distribution to avoid a bias towards low-resource languages.
    pooled_freqs = ngram_freqs.mean(axis=0) + 1e-9
    log_odds = np.log((1 - _POOLED_SHARE) * ngram_freqs / pooled_freqs + _POOLED_SHARE)
    written_in = script_freqs.T >= min_script_share
    written_in[~written_in.any(axis=1)] = True
    return LanguageModel(
        languages or (UNDETERMINED,), log_odds, written_in, script_table
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 25.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, using only the text.

    Each span has a ``start`` and an exclusive ``end`` in code points, and a ``lang``. ``lang_pred``
    is the language whose spans contain the most letters, with ties broken alphabetically. ``score``
    is that language's share of the letters times its probability over those spans. Texts without
    letters get ``und``, a score of 0 and no spans. A model trained without labelled text always
    predicts ``und``.

    Long texts are not truncated. Returns one row per input row, including duplicates and rows
    without an id, so empty input gives empty output. Existing columns with the same names are
    overwritten.
    """
    shared_model = share(docs.sparkSession, model)
    return add_columns(
        docs,
        sanitize_text(),
        lambda texts: _identify_batch(texts, shared_model.value, switch_penalty),
        _RESULT_SCHEMA,
    )


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _words(
    texts: pa.Array, script_table: np.ndarray
) -> tuple[TextSegments, np.ndarray]:
    """Return lowercased words and their scripts. Combining marks inherit the preceding script."""
    characters = Characters(pc.utf8_lower(texts))
    scripts = script_table[characters.points]
    if (is_mark := scripts == _COMBINING_MARK_CLASS).any():
        is_mark[characters.offsets[characters.offsets < len(is_mark)]] = False
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(is_mark))))
        ]
        scripts[scripts == _COMBINING_MARK_CLASS] = 0
    words = characters.pieces(scripts)
    return words, scripts[words.starts]


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-word offsets for each n-gram order of the space-padded words."""
    space, empty = (pa.scalar(text, words.type) for text in (" ", ""))
    padded = Characters(pc.binary_join_element_wise(space, words, space, empty))
    code_points = padded.points.astype(np.uint64)
    remaining_chars = padded.offsets[
        offsets_to_parent_indices(padded.offsets) + 1
    ] - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        hashes = (hashes + np.roll(code_points, 1 - order)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        starts = np.flatnonzero(remaining_chars >= order)
        buckets = (hashes[starts] >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        yield buckets, np.searchsorted(starts, padded.offsets)


def _count_ngrams_and_scripts(
    batches, languages: tuple[str, ...], script_table
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts per partition so output size is bounded regardless of input size."""
    counts = defaultdict(lambda: np.zeros(_COUNTERS))
    for batch in batches:
        for language in batch["lang"].unique():
            lang_counts = counts[languages.index(language.as_py())]
            for texts in slice_batch(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words, scripts = _words(texts, script_table)
                codes, unique_words = factorize(words.strings)
                word_counts = np.bincount(codes)
                lang_counts[_BUCKETS:] += np.bincount(
                    scripts, minlength=_COUNTERS - _BUCKETS
                )
                for buckets, offsets in _hash_ngrams(unique_words):
                    lang_counts += np.bincount(
                        buckets, np.repeat(word_counts, np.diff(offsets)), _COUNTERS
                    )
    for lang_index, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        counter_ids = lang_index * _COUNTERS + nonzero
        yield pa.record_batch(
            {"counter": counter_ids, "count": lang_counts[nonzero].astype(np.int64)}
        )


def _score_words(
    unique_words: pa.Array, scripts: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return ``[word, language]`` scores, averaged across n-gram orders because they overlap."""
    candidates = model.written_in[scripts]
    scores = np.zeros(candidates.shape)
    for buckets, offsets in _hash_ngrams(unique_words):
        for lang_index in np.flatnonzero(candidates.any(axis=0)):
            weights = model.log_odds[lang_index][buckets]
            scores[:, lang_index] += reduce_lists(weights, offsets, dtype=np.float64)
    return np.where(
        candidates,
        scores / _MAX_NGRAM_ORDER,
        _EXCLUDED_SCORE + scores.min(axis=1, keepdims=True),
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> dict:
    words, scripts = _words(texts, model.script_table)
    codes, unique_words = factorize(words.strings)
    script_by_code = np.zeros(len(unique_words), np.uint8)
    script_by_code[codes] = scripts
    scores = _score_words(unique_words, script_by_code, model)
    path = find_best_paths(scores, codes, words.offsets, switch_penalty)

    text_indices = words.owners
    num_langs = len(model.languages)
    letter_counts = np.bincount(
        text_indices * num_langs + path, words.lengths, len(texts) * num_langs
    )
    letter_counts = letter_counts.reshape(-1, num_langs)
    primary_lang = letter_counts.argmax(axis=1)
    primary_words = np.flatnonzero(path == primary_lang[text_indices])
    logits = np.column_stack(
        [
            np.bincount(
                text_indices[primary_words], column[codes[primary_words]], len(texts)
            )
            for column in scores.T
        ]
    )
    probabilities = _normalize_rows(np.exp(logits - logits.max(axis=1, keepdims=True)))

    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_offsets = run_offsets(text_indices, path)
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    text_starts = np.cumsum([0, *pc.utf8_length(texts).to_numpy()])[
        text_indices[first_words]
    ]
    return {
        "lang_pred": lang_names.take(
            np.where(words.per_text > 0, primary_lang, num_langs)
        ),
        "score": (_normalize_rows(letter_counts) * probabilities)[
            np.arange(len(texts)), primary_lang
        ],
        "spans": build_struct_lists(
            np.searchsorted(first_words, words.offsets),
            start=(words.starts[first_words] - text_starts).astype(np.int32),
            end=(words.ends[last_words] - text_starts).astype(np.int32),
            lang=lang_names.take(path[first_words]),
        ),
    }
