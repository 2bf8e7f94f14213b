"""Test data factories for staffing records, register entries and quality scores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shiftlake.sources.inputs import RawTables
from shiftlake.sources.schemas import RAW_QUALITY, RAW_REGISTER, RAW_STAFFING
from shiftlake.warehouse.register import standardize_register
from shiftlake.warehouse.staffing import standardize_staffing
from tests.support import make_input_df

JANUARY = "2024-01-05"
APRIL = "2024-04-05"
JULY = "2024-07-05"


def record(
    number="000001", *, day="03/01/2024", census=10, load=APRIL, **hours
) -> dict:
    row = {"provnum": number, "workdate": day, "mdscensus": census, "load_date": load}
    return {**row, "hrs_rn": 30.0, **hours}


def entry(number="000001", *, name="Oak", state="QB", beds="100", load=JANUARY) -> dict:
    return {
        "cms_certification_number_ccn": number,
        "provider_name": name,
        "provider_state": state,
        "number_of_certified_beds": beds,
        "load_date": load,
    }


def score(number="000001", *, measure="611", adjusted=1.0, load=JANUARY) -> dict:
    return {
        "cms_certification_number_ccn": number,
        "measure_code": measure,
        "adjusted_score": adjusted,
        "load_date": load,
    }


def make_staffing_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return standardize_staffing(make_input_df(spark, RAW_STAFFING, rows))


def make_register_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return standardize_register(make_input_df(spark, RAW_REGISTER, rows))


def raw_tables(
    spark: SparkSession,
    staffing_rows: Iterable[dict] = (),
    register_rows: Iterable[dict] = (),
    quality_rows: Iterable[dict] = (),
) -> RawTables:
    return RawTables(
        make_input_df(spark, RAW_STAFFING, staffing_rows),
        make_input_df(spark, RAW_REGISTER, register_rows),
        make_input_df(spark, RAW_QUALITY, quality_rows),
    )
