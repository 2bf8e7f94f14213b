"""Tests for KPI calculations, published views and their query plans."""

from __future__ import annotations

import re

import pytest

from shiftlake.plans.refresh import refresh, run_refresh
from shiftlake.reporting import dashboard, kpis, queries
from shiftlake.reporting.rollup import build_rollup_from_inputs
from shiftlake.reporting.views import (
    ENRICHED_VIEW,
    FACILITY_VIEW,
    MONTHLY_VIEW,
    publish_views,
)
from shiftlake.sources.inputs import RawTables
from shiftlake.warehouse.processed import ProcessedZone
from tests.records import (
    APRIL,
    entry,
    raw_tables,
    record,
    make_register_df,
    make_staffing_df,
)
from tests.support import assert_same_rows, get_query_plan, collect_sorted_rows


def rollup(spark, records, entries=()):
    staffing = make_staffing_df(spark, *records)
    register = make_register_df(spark, *entries)
    return build_rollup_from_inputs(staffing, register, by_month=True)


def test_kpis_use_mean_of_ratios_instead_of_ratio_of_sums(spark):
    records = [record(census=10), record(census=30), record(census=None)]
    kpi_row = kpis.monthly_kpis(rollup(spark, records, [entry(beds="40")])).first()
    assert kpi_row.avg_nurse_to_patient_ratio == (3 + 1) / 2
    assert kpi_row.avg_mds_census == pytest.approx(40 / 3)
    assert kpi_row.avg_bed_utilization_rate == pytest.approx(1 / 3)


def test_record_is_counted_once_per_register_snapshot(spark):
    records = [record("1", hrs_rn=10.0), record("2", hrs_rn=40.0)]
    kpi_row = kpis.monthly_kpis(
        rollup(spark, records, [entry(), entry(load=APRIL)])
    ).first()
    assert (kpi_row.total_nurse_hours, kpi_row.avg_nurse_to_patient_ratio) == (
        60.0,
        2.0,
    )


def test_null_month_sorts_last(spark):
    records = [record(day="never"), record(day="04/01/2024"), record(day="03/01/2024")]
    panel = dashboard.monthly_trend(rollup(spark, records)).collect()
    assert [row[:2] for row in panel] == [(1, "2024-03"), (2, "2024-04"), (3, None)]


def test_state_panel_keeps_unmatched_facilities_and_drops_null_ccns(spark):
    records = [record("1"), record("2"), record(None, hrs_rn=900.0)]
    panel = dashboard.state_staffing(rollup(spark, records, [entry()]))
    assert collect_sorted_rows(panel) == [(1, "QB", 3.0), (2, None, 3.0)]


def test_top_ten_groups_and_breaks_ties_by_provider_name(spark):
    names = {
        f"{n:06d}": name for n, name in enumerate([None, "Z", "Z", *"ABCDEFGHIJK"])
    }
    entries = [entry(ccn, name=name) for ccn, name in names.items()]
    panel = dashboard.top_hours(rollup(spark, map(record, names), entries)).collect()
    assert [row.provider_name for row in panel] == [*"ZABCDEFGHI"]
    assert [row.total_nurse_hours for row in panel[:2]] == [60.0, 30.0]


def test_panel_prunes_columns_and_aggregates_before_join(spark, awkward_dir):
    plan = get_query_plan(queries.dash_total_hours(spark, awkward_dir))
    assert (
        "ReadSchema: struct<provnum:string,hrs_rn:double,hrs_lpn:double,hrs_cna:double>"
        in plan
    )
    assert re.search(r"Join.*\n.*HashAggregate", plan)


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory) -> str:
    zone = run_refresh(spark, awkward_dir, str(tmp_path_factory.mktemp("processed")))
    publish_views(zone, "published")
    return "published"


@pytest.mark.parametrize(
    ("view", "query"),
    [
        (ENRICHED_VIEW, queries.view_fact_enriched),
        (MONTHLY_VIEW, queries.view_monthly_kpis),
        (FACILITY_VIEW, queries.view_facility_kpis),
    ],
)
def test_published_view_matches_its_query(spark, awkward_dir, published, view, query):
    view_name = f"{published}.{view}"
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    assert_same_rows(
        spark.table(view_name).toArrow(), query(spark, awkward_dir).toArrow()
    )


def test_month_filter_on_view_prunes_partitions(spark, published):
    april_df = spark.sql(
        f"SELECT * FROM {published}.{MONTHLY_VIEW} WHERE year_month = '2024-04'"
    )
    assert re.search(
        r"PartitionFilters: .*year_month#\d+ = 2024-04", get_query_plan(april_df)
    )


@pytest.mark.parametrize("view", [ENRICHED_VIEW, MONTHLY_VIEW, FACILITY_VIEW])
def test_view_supports_aqe_skew_join(spark, published, configure, view):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        }
    )
    view_df = spark.table(f"{published}.{view}")
    view_df.toArrow()
    assert "skew=true" in get_query_plan(view_df)


def test_republishing_picks_up_partition_and_schema_changes(spark, tmp_path):
    zone = ProcessedZone(spark, str(tmp_path))
    refresh(raw_tables(spark, [record()], [entry()]), zone)
    publish_views(zone, "again")
    raw = raw_tables(spark, [record(day="05/01/2024")], [entry()])
    refresh(
        RawTables(raw.staffing, raw.register.drop("provider_state"), raw.quality), zone
    )
    publish_views(zone, "again")
    view_df = spark.table(f"again.{ENRICHED_VIEW}")
    assert collect_sorted_rows(view_df, "year_month", "facility_state") == [
        ("2024-05", None)
    ]
    assert ("dash_state_staffing", 1, None, 3.0) in collect_sorted_rows(
        dashboard.build_all_panels(zone)
    )
