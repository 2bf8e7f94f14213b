from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shiftlake.llm import queries, simhash
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_documents,
    make_prose,
    write_tables,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_similar_pairs(codes, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_connected_components_match_brute_force(spark, distance):
    rng, codes = random.Random(distance), [0, 2**64 - 1, 2**63]
    while len(codes) < 400:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes.append(rng.choice(codes) ^ flip_mask)
    codes = {code - 2**64 * (code >= 2**63) for code in codes}
    fingerprints_df = spark.createDataFrame(
        [(code,) for code in codes], "fingerprint long"
    )
    edges = collect_sorted_rows(
        simhash.link_fingerprints(fingerprints_df, len(codes), distance)
    )
    assert groups(codes, edges) == groups(
        codes, brute_force_similar_pairs(codes, distance)
    )


def test_query_matches_brute_force(spark, tmp_path, as_if_large):
    original = make_prose(50, 900)
    edited_texts = [
        original[: 40 * n] + " edited " + original[40 * n :] for n in range(25)
    ]
    rows = edge_case_documents() + documents(
        [*edited_texts, *[original.upper()] * 40], start=100
    )
    fingerprints = {text: fingerprint(text) for _, text, *_ in rows}
    components = groups(
        fingerprints.values(), brute_force_similar_pairs(set(fingerprints.values()), 4)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(text):
        ids = [
            row[0]
            for row in rows
            if fingerprints[row[1]] in components[fingerprints[text]]
        ]
        return min((n for n in ids if n is not None), default=None)

    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "fingerprint", "least", "root"
    )
    result = collect_sorted_rows(
        queries.simhash_groups(spark, write_tables(tmp_path, documents=docs))
    )
    expected = [
        (doc_id, f"{fingerprints[text]:016x}", get_min_doc_id(text))
        for doc_id, text, *_ in rows
    ]
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    text_a, text_b, text_c = (make_prose(seed, 80) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ]
    rows += [(None, text_c), (8, None), (9, "")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "identity"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (2, text_a),
        (5, text_b),
        (8, None),
    ]


def test_empty_input(no_docs):
    assert simhash.group_near_duplicates(no_docs).collect() == []
