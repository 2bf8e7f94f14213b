"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from shiftlake.named_queries import discover_queries, get_query_sql
from tests.support import assert_matches_sql, sample_data_dir

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

DAILY_QUERIES = [
    "ingest_changed_files",
    "source_file_validation",
    "read_staffing_csv",
    "fact_staffing_daily",
    "dim_facility",
    "view_monthly_kpis",
    "view_facility_kpis",
    "dashboard_refresh",
]
SIZE_DEPENDENT_QUERIES = [
    "ingest_listing",
    "ingest_manifest",
    "refresh_outages",
    "fact_staffing_daily",
    "fact_latest_only",
    "fact_as_of_provider",
    "view_fact_enriched",
    "facility_rank_in_state",
    "staffing_quarantine",
    "provider_name_collisions",
    "stream_fact_append",
]
MATERIALIZING_QUERIES = [
    "read_staffing_csv",
    "raw_zone_partitions",
    "scheduled_run_end_to_end",
    "staffing_incremental_merge",
    "provider_near_duplicates",
    "facility_site_groups",
    "stream_fact_append",
    "stream_failure_alerts",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(spark, QUERIES[name], awkward_dir)


@pytest.mark.parametrize("name", DAILY_QUERIES)
def test_matches_sql_on_sample_tables(spark, name):
    assert_matches_sql(spark, QUERIES[name], sample_data_dir("sf0.01"))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_table_query_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(spark, QUERIES[name], awkward_dir)


@pytest.mark.parametrize("name", MATERIALIZING_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, QUERIES[name], empty_dir)


@pytest.mark.parametrize(
    "name", ["staffing_standardize", "ingest_replay_polls", "census_trend"]
)
def test_matches_sql_with_non_default_session_config(
    spark, awkward_dir, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        }
    )
    assert_matches_sql(spark, QUERIES[name], awkward_dir)
