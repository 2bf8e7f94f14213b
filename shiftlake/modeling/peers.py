"""Cluster facilities into peer groups by size, staffing level and registered-nurse coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.arithmetic import or_zero
from shiftlake.operators.clustering import fit_centres, nearest_centre
from shiftlake.sources.scratch import materialize_with_metrics

FEATURES = ("avg_census", "avg_ratio", "avg_rn_ratio")
# Round scaled features so that summation order cannot change a facility's cluster assignment.
_DECIMALS = 7
_CONSTANT_SPREAD = 1e-10


def assign_peer_groups(
    staffing: DataFrame, n_groups: int = 4, min_records: int = 28
) -> DataFrame:
    """Return each facility's features and ``peer_group``, numbered by ascending facility size.

    Features are standardized to unit variance so that the census does not outweigh the ratios.
    """
    profiles, stats = materialize_with_metrics(
        staffing.filter(F.col("ccn").isNotNull() & (F.col("mdscensus") > 0))
        .groupBy("ccn")
        .agg(
            F.avg("mdscensus").alias("avg_census"),
            F.avg("nurse_to_patient_ratio").alias("avg_ratio"),
            F.avg(or_zero("hrs_rn") / F.col("mdscensus")).alias("avg_rn_ratio"),
            F.count("*").alias("records"),
        )
        .filter(F.col("records") >= min_records)
        .drop("records"),
        "profiles",
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    scaled = {}
    for name in FEATURES:
        mean = stats[f"mean_{name}"] or 0.0
        stddev = stats[f"spread_{name}"] or 0.0
        factor = 1 / stddev if stddev > _CONSTANT_SPREAD * abs(mean) else 0.0
        scaled[f"scaled_{name}"] = F.round((F.col(name) - mean) * factor, _DECIMALS)
    points = profiles.withColumns(scaled)
    centroids = fit_centres(points, list(scaled), n_groups)
    cluster_id = nearest_centre(list(scaled), centroids) if centroids.size else F.lit(0)
    return points.select("ccn", *FEATURES, cluster_id.alias("peer_group"))
