from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftlake.llm import sparse_join
from tests.support import get_query_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("max_words", "filtered"), [(10_000, True), (8, True), (1, False)]
)
def test_matches_left_join_at_any_filter_saturation(
    spark, as_if_large, monkeypatch, max_words, filtered
):
    monkeypatch.setattr(sparse_join, "_MAX_WORDS", max_words)
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id"))
    left_df = spark.range(3_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 4_000, 25).selectExpr("id AS key", "-id AS value")
    joined_df = sparse_join.join_sparse(left_df, lookup_df, ["key"], 160)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(lookup_df, "key", "left")
    )
    assert (
        "Union" in get_query_plan(joined_df)
    ) == filtered and "Sort" not in get_query_plan(joined_df)
