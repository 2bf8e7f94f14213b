"""Encode and decode text using a byte-level BPE vocabulary in ``tokenizer.json`` format.

Output matches the ``tokenizers`` library without added special tokens, truncation or padding.
Encoding and decoding are both narrow transformations, so neither needs a shuffle.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.llm.arrays import sizes_to_offsets
from shiftlake.llm.corpus import sanitize_text
from shiftlake.llm.merges import BoundedCache, MergeTable
from shiftlake.llm.tasks import add_columns, share

# Default byte-level pre-tokenizer pattern, used when the config does not specify one.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Normalizer sequence used by lowercase vocabularies with an end-of-word suffix.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_MAX_CACHE_BYTES = 80 * 1024**2
_WORD_END = 256


def default_vocabulary() -> str:
    """Return the path of the lowercase vocabulary with end-of-word markers in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(
    docs: DataFrame, vocabulary_file: str, *, decode: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Special tokens map to their ids.

    ``decode`` also adds the output of ``decode_ids``, avoiding a second Python worker per task.
    Text is never truncated. Each input row produces one output row, including duplicates and rows
    without an id, so empty input gives empty output. Existing columns of the same name are replaced.
    """
    config = _load_tokenizer_config(vocabulary_file)
    shared_codecs = share(
        docs.sparkSession, (Encoder(config), decode and Decoder(config))
    )

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        encoder, decoder = shared_codecs.value
        ids = encoder(texts)
        return {"token_ids": ids, "decoded": decoder and decoder(ids)}

    schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return add_columns(docs, sanitize_text(), encode_batch, schema)


def decode_ids(df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    Null arrays decode to an empty string, and null or unknown ids are skipped. If the config has
    no decoder, the raw vocabulary tokens are joined with spaces.
    """
    decoder = share(df.sparkSession, Decoder(_load_tokenizer_config(vocabulary_file)))
    ids = F.coalesce(F.col("token_ids"), F.array())
    return add_columns(
        df, ids, lambda id_lists: {"decoded": decoder.value(id_lists)}, "decoded string"
    )


def checksum_columns() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 checksums of space-joined ``token_ids`` and of ``decoded``."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


class Encoder:
    """Extract special tokens, split the remaining text into words and BPE-encode each word."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix")
        alphabet = {
            chr(byte): vocab[char] for byte, char in enumerate(_bytes_to_unicode())
        }
        if self._suffix:
            for byte, char in enumerate(_bytes_to_unicode(), _WORD_END):
                alphabet[chr(byte)] = vocab[char + self._suffix]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            alphabet, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._words = BoundedCache(
            self._encode_word, _MAX_CACHE_BYTES, _estimate_cache_entry_bytes
        )
        self._split = _PreTokenizer(config)

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for i, part in enumerate(self._around_special.split(text)):
                if i % 2:
                    ids.append(self._special[part])
                else:
                    ids.frombytes(
                        b"".join(map(self._words.__getitem__, self._split(part)))
                    )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        if self._suffix:
            symbols = symbols[:-1] + chr(_WORD_END + ord(symbols[-1]))
        return array("i", self._merges.encode(symbols)).tobytes()


class Decoder:
    """Decode batches of token ids with a vectorized vocabulary lookup."""

    def __init__(self, config: dict):
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        self._to_bytes = config["decoder"] is not None
        if self._to_bytes:
            char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
            id_to_bytes = {
                token_id: bytes(map(char_to_byte.get, token))
                for token_id, token in id_to_token.items()
            }
        else:
            id_to_bytes = {
                token_id: token.encode() for token_id, token in id_to_token.items()
            }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = pa.scalar(b"" if self._to_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        texts = [
            data.decode(errors="replace")
            for data in joined.to_numpy(zero_copy_only=False)
        ]
        return pa.array(texts, pa.string())


class _PreTokenizer:
    """Normalize text and split it into words that are encoded independently.

    Unicode versions disagree on recently added characters, so text containing any falls back to
    the configured ``tokenizers`` normalizer and pre-tokenizer, which are several times slower.
    """

    def __init__(self, config: dict):
        first_step = config["pre_tokenizer"].get("pretokenizers", [{}])[0]
        self._pattern = regex.compile(
            first_step.get("pattern", {}).get("Regex", BYTE_LEVEL_PATTERN)
        )
        self._folds = config["normalizer"] is not None
        self._recent = _recent_unicode_pattern()
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and self._recent.search(text):
            text = self._normalizer.normalize_str(text) if self._folds else text
            return [
                text[slice(*span)]
                for _, span in self._pre_tokenizer.pre_tokenize_str(text)
            ]
        if self._folds:
            # The library lowercases per character, so bypass Python's final-sigma rule.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._pattern.findall(text)


def _load_tokenizer_config(vocabulary_file: str) -> dict:
    """Load the config, raising ``ValueError`` for unsupported steps that would change token ids."""
    config = json.loads(Path(vocabulary_file).read_text("utf-8"))
    model = config["model"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    split_modes = [(step.get("behavior"), step.get("invert")) for step in split_steps]
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (
            normalizer is None
            or (split_steps and normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS)
        )
        and (byte_level.get("type"), byte_level.get("add_prefix_space"))
        == ("ByteLevel", False)
        and split_modes
        == ([] if byte_level.get("use_regex", True) else [("Removed", True)])
        and (config["decoder"] or byte_level)["type"] == "ByteLevel"
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{vocabulary_file} is not a plain byte-level BPE tokenizer")
    return config


def _estimate_cache_entry_bytes(word: str) -> int:
    """Estimate the memory used by a dict entry holding a word and its token ids."""
    return 130 + 8 * len(word)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _recent_unicode_pattern() -> re.Pattern:
    """Build a regex for characters not assigned in the Unicode 3.2 Basic Multilingual Plane."""
    bmp_chars = map(chr, range(0x10000))
    assigned_chars = (
        char for char in bmp_chars if unicodedata.ucd_3_2_0.category(char) != "Cn"
    )
    return re.compile(f"[^{re.escape(''.join(assigned_chars))}]")
