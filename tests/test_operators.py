"""Tests for the generic operators, checked against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlake.audits.identity import find_similar_ccn_pairs
from shiftlake.operators import clustering, similarity
from shiftlake.operators.clustering import fit_centres
from shiftlake.operators.components import connected_components
from shiftlake.operators.joins import join_lookup
from shiftlake.operators.running import (
    with_descending_rank,
    with_group_aggregate,
    with_preceding_sum,
)
from shiftlake.sources.scratch import materialize
from tests.support import make_df, get_query_plan, collect_sorted_rows


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 3000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(spark, hot_rows, as_if_large, match_nulls):
    lookup = make_df(
        spark, "key value", [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (5, "unused")]
    )
    condition = (
        hot_rows.key.eqNullSafe(lookup.key)
        if match_nulls
        else hot_rows.key == lookup.key
    )
    expected_df = hot_rows.join(lookup, condition, "left").select(hot_rows.key, "value")
    salted_df = join_lookup(hot_rows, lookup, ["key"], match_nulls=match_nulls)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark, hot_rows, as_if_large):
    joined_df = join_lookup(hot_rows, make_df(spark, "key value", [(0, "a")]), ["key"])
    partition_sizes = Counter(
        pid for (pid,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 3000
    assert max(partition_sizes.values()) < 750


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    df = spark.range(10)
    lookup = spark.range(1000).withColumn("value", F.lit(1))
    assert "BroadcastHashJoin" in get_query_plan(join_lookup(df, lookup, ["id"]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    assert "Broadcast" not in get_query_plan(join_lookup(df, lookup, ["id"]))


def test_group_aggregate_spreads_hot_key_across_partitions(spark, as_if_large):
    group_key = F.when(F.col("id") < 2000, -1).otherwise(F.col("id") % 500)
    df = spark.range(3000).withColumn("g", group_key)
    aggregated_df = with_group_aggregate(df, "g", "id", F.sum, F.lit(1), "size")
    rows = collect_sorted_rows(
        aggregated_df.select("id", "size", F.spark_partition_id())
    )
    assert [size for _, size, _ in rows] == [2000] * 2000 + [2] * 1000
    assert max(Counter(pid for *_, pid in rows).values()) < 750


def test_preceding_sum_accumulates_across_partitions(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), n, rng.randint(-3, 9))
        for n in range(400)
    ]
    summed_df = with_preceding_sum(
        make_df(spark, "g n v", rows), ["g"], ["n"], F.col("v"), "before"
    )
    expected = [(n, sum(v for h, m, v in rows if h == g and m < n)) for g, n, _ in rows]
    assert collect_sorted_rows(summed_df, "n", "before") == expected


def test_tied_values_share_a_rank(spark, as_if_large):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), n, rng.choice([1.5, rng.random()])) for n in range(300)]
    ranked_df = with_descending_rank(make_df(spark, "g n v", rows), ["g"], "v", "rank")
    expected = [(n, 1 + sum(h == g and w > v for h, _, w in rows)) for g, n, v in rows]
    assert collect_sorted_rows(ranked_df, "n", "rank") == expected


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700))]
    edges += [(1, 2), (2, 3), (3, 1), (3, 1), (7, 7), (8, None)]
    roots = dict.fromkeys([2, 3], 1) | dict.fromkeys(range(101, 140), 100)
    roots |= dict.fromkeys([*range(501, 700), 999], 500)
    assert (
        dict(
            collect_sorted_rows(
                connected_components(make_df(spark, "a b", edges), "a", "b")
            )
        )
        == roots
    )


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize(
    ("crowded", "few"), [(1, 10_000), (8, 10_000), (8, 0), (30, 0), (10_000, 0)]
)
def test_similar_pairs_match_brute_force_for_each_candidate_filter(
    spark, monkeypatch, crowded, few
):
    monkeypatch.setattr(similarity, "CROWDED_SEGMENT", crowded)
    monkeypatch.setattr(similarity, "FEW_CROWDED", few)
    rng = random.Random(5)
    words = ("".join(rng.choices("ab😀", k=rng.randint(1, 7))) for _ in range(250))
    texts = sorted(
        {(rng.choice("xxy"), word + rng.choice(["", " care"])) for word in words}
    )
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations(texts, 2)
        if left_block == right_block and (distance := edit_distance(left, right)) <= 2
    ]
    assert (
        collect_sorted_rows(
            similarity.find_similar_pairs(make_df(spark, "block text", texts * 2), 2)
        )
        == expected
    )


def test_centres_do_not_depend_on_partitioning(spark):
    true_centres = np.array([[-2.0, 0.0], [0.0, 2.0], [2.0, -1.0]])
    points = np.repeat(true_centres, 60, axis=0) + np.random.default_rng(6).normal(
        0, 0.2, (180, 2)
    )
    df = make_df(spark, "x y", points.tolist())
    centres, repartitioned_centres = (
        fit_centres(df.repartition(n), ["x", "y"], 3) for n in (1, 7)
    )
    np.testing.assert_array_equal(centres, repartitioned_centres)
    np.testing.assert_allclose(centres, true_centres, atol=0.1)


def test_points_in_one_histogram_bin_populate_all_clusters(spark):
    points = make_df(spark, "x", [(0.01,), (0.02,), (0.03,), (0.03,), (0.04,)])
    assert fit_centres(points, ["x"], 4).ravel().tolist() == [0.01, 0.02, 0.03, 0.04]


def test_centre_initialization_uses_all_points(spark):
    features = {
        name: F.randn(seed) * 8 + 2 for seed, name in zip((100, 200, 300), "xyz")
    }
    points = spark.range(0, 100_000, numPartitions=2).withColumns(features)
    (centre,) = clustering._initialize_centres(points, list(features), 1)
    np.testing.assert_allclose(
        centre, points.agg(*map(F.avg, features)).first(), atol=1e-6
    )


def test_pairs_for_frequent_name_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    names = spark.range(2_000).selectExpr(
        "string(id) AS ccn", "'hill' AS block", "'oak' AS text"
    )
    partition_counts = (
        find_similar_ccn_pairs(materialize(names, "names"), 2)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 1_999_000 and max(sizes) < sum(sizes) / 4
