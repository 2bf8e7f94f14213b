"""Scalability tests: shuffles are minimized and data per task stays bounded as tables grow."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftlake.named_queries import discover_queries
from shiftlake.operators import partitions
from shiftlake.plans.refresh import run_refresh
from shiftlake.plans.releases import VersionedZone
from shiftlake.sources.inputs import RawTables
from shiftlake.sources.schemas import RAW_QUALITY, RAW_REGISTER, RAW_STAFFING
from shiftlake.warehouse.fact import build_fact, build_latest_fact
from shiftlake.warehouse.processed import FACT, ProcessedZone
from shiftlake.warehouse.register import read_register
from shiftlake.warehouse.staffing import (
    DERIVED_MEASURES,
    read_staffing,
    standardize_staffing,
)
from tests.records import APRIL, JULY, entry, record, make_register_df, score
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    write_input,
)

QUERIES = discover_queries()
PARTITIONS = 37


@pytest.fixture
def large_dir(spark, tmp_path, configure, monkeypatch) -> str:
    """Write inputs treated as too large to broadcast, sizing staffing for ``PARTITIONS`` tasks."""
    ccns = [f"{n:06}" for n in range(20)]
    days = [f"{month:02}/{day:02}/2024" for month in (1, 2, 3) for day in range(1, 26)]
    records = [
        record(
            ccn,
            day=day,
            load=load_date,
            hrs_rn=n + (load_date == JULY) + 900.0 * (n == 9),
        )
        for ccn in ccns
        for n, day in enumerate(days)
        for load_date in ([APRIL] if n % 5 else [APRIL, JULY, JULY])
    ]
    write_input(tmp_path, RAW_STAFFING, records, files=2)
    write_input(tmp_path, RAW_REGISTER, map(entry, ccns))
    write_input(tmp_path, RAW_QUALITY, map(score, ccns))
    size = sum(
        file.stat().st_size for file in tmp_path.glob(f"{RAW_STAFFING.name}.parquet/*")
    )
    monkeypatch.setattr(partitions, "BYTES_PER_PARTITION", -(-size // PARTITIONS))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return str(tmp_path)


def get_shuffle_partition_counts(df: DataFrame, column: str) -> list[int]:
    """Return the partition count of each hash shuffle whose input includes the column."""
    pattern = (
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(.*, (\d+)\), "
    )
    exchanges = re.findall(pattern, get_query_plan(df))
    return [
        int(count)
        for columns, count in exchanges
        if re.search(rf"\b{column}#", columns)
    ]


def test_latest_record_selection_uses_one_shuffle(spark, large_dir):
    fact = build_latest_fact(
        read_staffing(spark, large_dir), read_register(spark, large_dir)
    )
    assert get_shuffle_partition_counts(
        fact.select("ccn", "provider_name"), "hrs_admin"
    ) == [PARTITIONS]
    assert_matches_sql(spark, QUERIES["fact_latest_only"], large_dir)


def test_latest_records_join_register_without_extra_shuffle(spark, large_dir):
    fact = build_latest_fact(
        read_staffing(spark, large_dir), read_register(spark, large_dir)
    )
    assert get_shuffle_partition_counts(fact, "hrs_rn") == [
        PARTITIONS
    ] and not get_shuffle_partition_counts(fact, "work_date")
    assert "Broadcast" not in get_query_plan(fact)


@pytest.mark.parametrize("days", [1, 250])
def test_latest_fact_splits_skewed_facility_or_day_across_partitions(
    spark, as_if_large, days
):
    day = F.date_add(F.lit("2024-01-01"), (F.col("id") % days).cast("int"))
    varying = {
        "workdate": F.date_format(day, "MM/dd/yyyy"),
        "hrs_rn": F.col("id").cast("double"),
    }
    constant = {
        name: F.lit(value) for name, value in record(hrs_lpn=0.0, hrs_cna=0.0).items()
    }
    raw_df = (
        spark.range(0, 2_000, numPartitions=32)
        .withColumns(constant | varying)
        .drop("id")
    )
    fact = build_latest_fact(
        standardize_staffing(raw_df), make_register_df(spark, entry())
    )
    row_counts = Counter(fact.select("provider_name", F.spark_partition_id()).collect())
    assert {name for name, _ in row_counts} == {"Oak"}
    assert row_counts.total() == 2_000 and max(row_counts.values()) < 1_300


def test_fact_stream_uses_shuffled_hash_join_without_sorting(spark, large_dir):
    with mock.patch.object(StreamingQuery, "stop", autospec=True) as mock_stop:
        assert_matches_sql(spark, QUERIES["stream_fact_append"], large_dir)
    with redirect_stdout(io.StringIO()) as plan:
        mock_stop.call_args.args[0].explain()
    assert "ShuffledHashJoin" in plan.getvalue() and "Sort" not in plan.getvalue()


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame passed to ``ProcessedZone.write`` per table, across all zones."""
    captured, original_write = {}, ProcessedZone.write

    def capture_write(zone: ProcessedZone, table: str, df: DataFrame) -> DataFrame:
        captured[table] = df
        return original_write(zone, table, df)

    monkeypatch.setattr(ProcessedZone, "write", capture_write)
    return captured


def assert_only_raw_columns_shuffled(fact: DataFrame) -> None:
    assert len(
        get_shuffle_partition_counts(fact, "hrs_rn")
    ) == 1 and "Sort" not in get_query_plan(fact)
    assert not any(
        get_shuffle_partition_counts(fact, column)
        for column in ("work_date", *DERIVED_MEASURES)
    )


def test_refresh_shuffles_only_raw_columns_and_compresses_with_zstd(
    spark, large_dir, written
):
    zone = run_refresh(spark, large_dir, f"{large_dir}/processed")
    assert_only_raw_columns_shuffled(written[FACT])
    assert {file.suffixes[-2] for file in Path(zone.root).rglob("*.parquet")} == {
        ".zstd"
    }
    expected_df = QUERIES["fact_staffing_daily"](spark, large_dir)
    assert_same_rows(zone.read(FACT).toArrow(), expected_df.toArrow())


def test_preview_writes_full_fact_and_shuffles_only_raw_columns(
    spark, large_dir, written
):
    assert QUERIES["preview_fact"](spark, large_dir).count() == 10
    assert_only_raw_columns_shuffled(written[FACT])
    assert "Broadcast" not in get_query_plan(written[FACT])
    expected_df = build_fact(
        read_staffing(spark, large_dir), read_register(spark, large_dir)
    )
    assert_same_rows(written[FACT].toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_deriving_measures_after_join_preserves_edge_case_rows(
    spark, as_if_large, request, tables
):
    data_dir = request.getfixturevalue(tables)
    fact = QUERIES["fact_staffing_daily"](spark, data_dir)
    expected_df = build_fact(
        read_staffing(spark, data_dir), read_register(spark, data_dir)
    )
    assert fact.schema == expected_df.schema
    assert_same_rows(fact.toArrow(), expected_df.toArrow())


def test_release_shuffles_only_raw_columns(spark, large_dir, written):
    VersionedZone(spark, f"{large_dir}/releases").publish(
        RawTables.read(spark, large_dir)
    )
    assert_only_raw_columns_shuffled(written[FACT])


@pytest.mark.parametrize(
    "name",
    [
        "census_gap_fill",
        "facility_rolling_staffing",
        "staffing_level_shifts",
        "staffing_outlier_days",
        "staffing_restatements",
        "staffing_delivery_lag",
    ],
)
def test_daily_series_partition_count_scales_with_input_size(spark, large_dir, name):
    result_df = QUERIES[name](spark, large_dir)
    assert get_shuffle_partition_counts(result_df, "ccn") == [PARTITIONS] * 2
    assert (
        re.search(r"\(\d+\) (Exchange|HashAggregate)", get_query_plan(result_df))[1]
        == "Exchange"
    )
    assert_matches_sql(spark, QUERIES[name], large_dir)


@pytest.mark.parametrize(
    "name", ["processed_schema_evolution", "scheduled_run_end_to_end"]
)
def test_scheduled_run_shuffles_only_raw_columns(
    spark, awkward_dir, as_if_large, written, name
):
    assert_matches_sql(spark, QUERIES[name], awkward_dir)
    assert_only_raw_columns_shuffled(written[FACT])


def test_as_of_fact_does_not_sort_staffing_records(spark, large_dir):
    plan = get_query_plan(QUERIES["fact_as_of_provider"](spark, large_dir))
    assert "ShuffledHashJoin LeftOuter BuildRight" in plan
    assert not re.search(r"\) Sort\nInput .*work_date#", plan)
