"""Predict whether a facility will be understaffed next week, using logistic regression."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shiftlake.sources.scratch import materialize_with_metrics
from shiftlake.warehouse.staffing import (
    LOW_STAFFING_HOURS,
    aggregate_facility_weeks,
    hours_per_resident,
    is_low_staffed,
)

FEATURES = ("last_margin", "margin_4w", "margin_26w", "low_share_8w")
# Just enough regularization to keep the weights finite when the classes are perfectly separable.
_REGULARIZATION = 1e-4
# Round the weights because their last digits depend on task completion order.
_DECIMALS = 3


def _previous_weeks_window(weeks: int) -> WindowSpec:
    return (
        Window.partitionBy("ccn")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * weeks, -7)
    )


def weekly_examples(staffing: DataFrame) -> DataFrame:
    """Build a labelled example for each facility-week that follows a reported week.

    Features are computed from earlier weeks only.
    """
    # Hours above or below the threshold, clipped to limit the influence of data entry errors.
    margin = F.greatest(
        F.lit(-1), F.least(F.lit(1), hours_per_resident() - LOW_STAFFING_HOURS)
    )
    return (
        aggregate_facility_weeks(staffing)
        .select(
            "ccn",
            "week_start",
            margin.alias("margin"),
            is_low_staffed().alias("was_low"),
        )
        .select(
            "ccn",
            "week_start",
            "was_low",
            F.avg("margin").over(_previous_weeks_window(1)).alias("last_margin"),
            F.avg("margin").over(_previous_weeks_window(4)).alias("margin_4w"),
            F.avg("margin").over(_previous_weeks_window(26)).alias("margin_26w"),
            F.avg(F.col("was_low").cast("int"))
            .over(_previous_weeks_window(8))
            .alias("low_share_8w"),
        )
        .filter(F.col("last_margin").isNotNull())
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df.withColumn("label", F.col("was_low").cast("double")))
    model = LogisticRegression(regParam=_REGULARIZATION).fit(assembled_df)
    log_odds = round(model.intercept, _DECIMALS) + sum(
        round(float(weight), _DECIMALS) * F.col(name)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_low_weeks(staffing: DataFrame, first_week: dt.date) -> DataFrame:
    """Train on weeks before ``first_week``; return the predicted risk and outcome for the rest."""
    is_train = F.col("week_start") < first_week
    examples, class_counts = materialize_with_metrics(
        weekly_examples(staffing),
        "weekly-examples",
        low=F.count_if(is_train & F.col("was_low")),
        other=F.count_if(is_train & ~F.col("was_low")),
    )
    # Fitting requires both classes; otherwise fall back to the facility's recent low-staffing rate.
    can_fit = class_counts["low"] > 0 and class_counts["other"] > 0
    risk = (
        _fit_risk_model(examples.filter(is_train)) if can_fit else F.col("low_share_8w")
    )
    return examples.filter(~is_train).select(
        "ccn", "week_start", F.round(risk, 9).alias("risk"), "was_low"
    )
