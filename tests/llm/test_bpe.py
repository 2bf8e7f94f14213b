from __future__ import annotations

import json
import os
import random
import sys
from hashlib import sha256
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shiftlake.llm import bpe, queries
from shiftlake.llm.merges import BoundedCache, MergeTable
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_documents,
    make_prose,
    write_tables,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def vocabulary(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def apply_merges_in_order(
    tokens: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged_id in merges:
        merged_tokens = []
        for token in tokens:
            if merged_tokens and (merged_tokens[-1], token) == (left, right):
                merged_tokens[-1] = merged_id
            else:
                merged_tokens.append(token)
        tokens = merged_tokens
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_dynamic_programming_matches_sequential_merges(seed):
    rng, merges = random.Random(seed), []
    while len(merges) < 25:
        pair = (
            rng.randrange(3 + len(merges) // 2),
            rng.randrange(3 + len(merges) // 2),
        )
        if pair not in [merge[:2] for merge in merges]:
            merges.append((*pair, 3 + len(merges)))
    merge_table = MergeTable({"a": 0, "b": 1, "c": 2}, merges)
    for _ in range(200):
        word = "".join(rng.choices("aabc", k=rng.randint(0, 30)))
        assert merge_table.encode(word) == apply_merges_in_order(
            list(map("abc".index, word)), merges
        )


@pytest.mark.parametrize("name", FILES)
def test_encode_and_decode_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"aAéΣßİ'’ \n\t\x1f\xa0́1²<|>/",
        "'s",
        "'LL",
        "</w>",
        "<|endoftext|>",
        "😀",
    ]
    chars = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]
    chars = chars[:0x20000] + chars[0x20000::97]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_prose(1, 2_000, "fr"),
        "<|startoftext|>a",
    ]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(2_000)]
    texts += [
        "".join(f"A{c}\u0323{c} 1{c}" for c in pair) for pair in batched(chars, 2)
    ]

    tokenizer = Tokenizer.from_file(vocabulary(name))
    definition = json.load(open(vocabulary(name)))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = bpe.Encoder(definition)(pa.array(texts))
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    decoded = bpe.Decoder(definition)(ids).to_pylist()
    assert decoded == tokenizer.decode_batch(expected, skip_special_tokens=False)


def test_lossless_vocabulary_round_trips_all_texts(spark):
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    vocab_path = vocabulary(FILES[1])
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocab_path), vocab_path).collect()
    assert all((row.decoded, row["a.b"]) == (row.text or "", "extra") for row in rows)
    assert bpe.encode_texts(docs, vocab_path, decode=True).collect() == rows


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([64, None, -5, 10**6, 321],)], "token_ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode_ids(df, vocabulary(FILES[0])), "decoded") == [
        ("",),
        ("a b</w>",),
    ]


def test_query_hashes_match_reference_tokenizer(spark, odd_docs, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary(FILES[0]))
    expected = []
    for doc_id, text, *_ in edge_case_documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    result = queries.bpe_round_trip(spark, write_tables(tmp_path, documents=odd_docs))
    assert sorted(collect_sorted_rows(result), key=str) == sorted(expected, key=str)


def test_empty_input(spark, no_docs, tmp_path):
    assert (
        queries.bpe_round_trip(
            spark, write_tables(tmp_path, documents=no_docs)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(no_docs, tmp_path):
    definition = json.load(open(vocabulary(FILES[0]))) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.encode_texts(no_docs, str(tmp_path / "other.json"))


def test_bounded_cache_does_not_exceed_capacity():
    cache = BoundedCache(str, 3)
    assert [cache[n] for n in range(10)] == list("0123456789") and len(cache) <= 3
