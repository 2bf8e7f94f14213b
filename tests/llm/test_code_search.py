from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftlake.llm import code_search, queries
from tests.llm.texts import with_conflicting_columns
from tests.support import collect_sorted_rows, sample_data_dir

CODES_SCHEMA = "id long, code long"


def brute_force_knn(query_rows, rows, k: int) -> list[tuple]:
    query_rows, rows = (
        {row for row in dataset if None not in row} for dataset in (query_rows, rows)
    )
    return sorted(
        (query_id, rank, neighbor_id, distance)
        for query_id, query_code in query_rows
        for rank, (distance, neighbor_id) in enumerate(
            sorted(
                (((query_code ^ code) % 2**64).bit_count(), row_id)
                for row_id, code in rows
            )[:k],
            1,
        )
    )


def search(spark, query_rows, rows, k: int) -> list[tuple]:
    input_dfs = (
        with_conflicting_columns(spark.createDataFrame(dataset, CODES_SCHEMA), "shard")
        for dataset in (query_rows, rows)
    )
    return collect_sorted_rows(code_search.find_nearest_codes(*input_dfs, k))


def test_search_is_exact_with_skew_ties_and_multiple_blocks(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(code_search, "_ROWS_PER_SHARD", 200)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    rng = random.Random(1)
    codes = [rng.getrandbits(64) - 2**63 for _ in range(900)]
    codes += [codes[0]] * 600 + [codes[1] ^ rng.getrandbits(12) for _ in range(400)]
    rows = [*enumerate(codes), (3, codes[3]), (None, codes[4]), (5000, None)]
    query_rows = [*rows[::37], *rows[-3:], (-1, 0), (-2, -1), rows[0]]
    assert search(spark, query_rows, rows, 7) == brute_force_knn(query_rows, rows, 7)


@pytest.mark.parametrize("rows", [[], [(1, -1)], [(1, 0), (2, -1), (3, 6)]])
def test_search_with_fewer_than_k_rows(spark, rows):
    assert search(spark, [(9, 0)], rows, 5) == brute_force_knn([(9, 0)], rows, 5)


def test_no_queries(spark):
    assert search(spark, [], [(1, 1)], 5) == []


def test_sign_codes(spark):
    vectors = [
        None,
        [],
        [1.0, -1.0, None, float("nan"), 0.0, 2.0],
        [1.0] * 64,
        [1.0] * 64 + [-3.0],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    codes = [
        row[0] for row in df.select(code_search.sign_code(F.col("vector"))).collect()
    ]
    assert codes == [None, None, 0b100001, -1, -2]


def test_query_has_full_recall_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.001")
    rows = [
        (
            row["vec_id"],
            sum(1 << bit for bit, value in enumerate(row["embedding"]) if value > 0),
        )
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert collect_sorted_rows(
        queries.nearest_embeddings(spark, data_dir)
    ) == brute_force_knn(query_rows, rows, 10)
