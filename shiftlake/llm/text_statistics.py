"""Per-text statistics: counts for the quality rules and features for the classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shiftlake.llm.arrays import factorize, reduce_lists
from shiftlake.llm.words import Characters, TextSegments

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
# Character classes whose ratios are used as features. The first matching class takes precedence.
CHARACTER_KINDS = {
    "upper": r"\p{Lu}",
    "letter": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "space": r"\s",
    "stop": r"[.。]",
    "comma": r"[,;:]",
    "exclamation": r"[!?]",
    "punctuation": r"\p{P}",
    "sign": r"\p{S}",
    "control": r"\p{C}",
}


def compute_base_counts(
    characters: Characters, words: TextSegments
) -> dict[str, np.ndarray]:
    """Count words, word characters, symbols, lines, duplicate lines and repeated words per text."""
    lines = characters.pieces(characters.points != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return {
        "n_words": words.per_text,
        "word_chars": reduce_lists(words.lengths, words.offsets),
        "n_symbols": characters.count(
            np.isin(characters.points, list(map(ord, SYMBOLS)))
        ),
        "n_dup_lines": reduce_lists(
            has_word & _is_duplicate_segment(lines), lines.offsets
        ),
        "n_repeat_words": reduce_lists(_in_repeated_window(words), words.offsets),
        "n_lines": reduce_lists(has_word, lines.offsets),
    }


def features(texts: pa.Array, kind_table: np.ndarray) -> np.ndarray:
    """Return finite features per text. ``kind_table`` maps code points to ``CHARACTER_KINDS`` ids."""
    characters = Characters(texts)
    words = characters.words()
    counts = compute_base_counts(characters, words)
    char_kinds = kind_table[characters.points]
    kind_ids = {name: kind_id for kind_id, name in enumerate(CHARACTER_KINDS, 1)}
    per_char = 1 / np.maximum(np.diff(characters.offsets), 1)
    per_word = 1 / np.maximum(counts["n_words"], 1)
    per_line = 1 / np.maximum(counts["n_lines"], 1)
    word_codes = _factorize_within_text(words)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return reduce_lists(mask, words.offsets) * per_word

    columns = [
        counts["n_words"],
        counts["n_lines"],
        counts["n_words"] * per_line,
        counts["word_chars"] * per_word,
        counts["n_symbols"] * per_word,
        counts["n_repeat_words"] * per_word,
        counts["n_dup_lines"] * per_line,
        reduce_lists(words.lengths, words.offsets, np.maximum),
        reduce_lists(np.bincount(word_codes)[word_codes], words.offsets, np.maximum)
        * per_word,
        word_ratio(_is_duplicate_code(word_codes)),
        word_ratio(np.diff(word_codes, prepend=-1) == 0),
        word_ratio(words.lengths <= 3),
        word_ratio(words.lengths >= 15),
        word_ratio(char_kinds[words.starts] == kind_ids["upper"]),
        word_ratio(char_kinds[words.ends - 1] == kind_ids["letter"]),
        *(
            reduce_lists(char_kinds == kind_id, characters.offsets) * per_char
            for kind_id in kind_ids.values()
        ),
    ]
    return np.column_stack(columns).astype(np.float32)


def _factorize_within_text(segments: TextSegments) -> np.ndarray:
    """Encode each distinct (text, segment) pair as an integer, in order of first appearance."""
    codes, uniques = factorize(segments.strings)
    return factorize(segments.owners * len(uniques) + codes)[0]


def _is_duplicate_code(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _is_duplicate_segment(segments: TextSegments) -> np.ndarray:
    return _is_duplicate_code(_factorize_within_text(segments))


def _in_repeated_window(words: TextSegments) -> np.ndarray:
    """Return a mask of the words in any ``REPEAT_WINDOW``-gram that repeats within its text.

    N-grams are extended one word at a time, and unique prefixes are pruned at each step.
    """
    codes, uniques = factorize(words.strings)
    text_indices = words.owners
    starts = np.flatnonzero(
        np.arange(len(codes)) + REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    group_ids = text_indices[starts]
    for step in range(REPEAT_WINDOW):
        group_ids, _ = factorize(group_ids * len(uniques) + codes[starts + step])
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
