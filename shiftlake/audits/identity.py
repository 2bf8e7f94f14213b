"""Facility entity resolution: name collisions, near duplicates and site grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.parsing import folded
from shiftlake.operators.components import connected_components
from shiftlake.operators.joins import join_lookup
from shiftlake.operators.similarity import find_similar_pairs
from shiftlake.sources.scratch import materialize
from shiftlake.warehouse.register import current_register, drop_null_ccn

# CCNs with the same name and city are paired in salt buckets of roughly this size.
_FACILITIES_PER_CHUNK = 24


def find_name_collisions(register_df: DataFrame) -> DataFrame:
    """Return facilities whose current name matches another's, ignoring case and extra spaces."""
    name_key = F.regexp_replace(folded(F.col("provider_name")), " +", " ")
    names_df = materialize(
        current_register(register_df)
        .select("ccn", "provider_name", name_key.alias("name_key"))
        .filter(F.col("name_key").isNotNull()),
        "names",
    )
    key_counts_df = names_df.groupBy("name_key").agg(F.count("*").alias("facilities"))
    exact_counts_df = names_df.groupBy("provider_name").agg(
        F.count("*").alias("exact_facilities")
    )
    colliding_df = join_lookup(names_df, key_counts_df, ["name_key"]).filter(
        F.col("facilities") > 1
    )
    return join_lookup(colliding_df, exact_counts_df, ["provider_name"])


def find_near_duplicates(register_df: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return CCN pairs with current or past names within ``max_edits`` edits in the same city."""
    names_df = materialize(
        register_df.select(
            "ccn",
            folded(F.col("provider_city")).alias("block"),
            folded(F.col("provider_name")).alias("text"),
        )
        .dropna()
        .distinct(),
        "names",
    )
    return (
        find_similar_ccn_pairs(names_df, max_edits)
        .groupBy(F.least("a", "b").alias("ccn_a"), F.greatest("a", "b").alias("ccn_b"))
        .agg(F.min("edits").alias("edits"))
    )


def find_similar_ccn_pairs(names_df: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(a, b, edits)`` for pairs of distinct ``(ccn, block, text)`` rows with similar text.

    Names are compared once, regardless of how many CCNs share them. Hot names are salted across a
    fixed number of partitions: they produce many pairs from few rows, so Spark would not detect
    the skew.
    """
    name_cols = ["block", "text"]
    num_salts = F.ceil(F.col("row_count") / _FACILITIES_PER_CHUNK)
    name_counts_df = names_df.groupBy(name_cols).agg(F.count("*").alias("row_count"))
    shared_df = materialize(
        name_counts_df.filter(F.col("row_count") > 1), "shared-names"
    )
    hot_names_df = shared_df.filter(num_salts > 1).select(
        *name_cols, num_salts.alias("slices")
    )
    effective_num_salts = F.coalesce("slices", F.lit(1))
    salted_df = join_lookup(names_df, hot_names_df, name_cols, counts=shared_df).select(
        "ccn", *name_cols, F.pmod(F.xxhash64("ccn"), effective_num_salts).alias("slice")
    )

    exact_df = shared_df.select(
        "block", F.col("text").alias("text_a"), F.col("text").alias("text_b")
    )
    pairs_df = find_similar_pairs(names_df, max_edits).unionByName(
        exact_df.withColumn("edits", F.lit(0))
    )
    for side in "ab":
        salt_counts_df = hot_names_df.withColumnRenamed("text", f"text_{side}")
        pairs_df = pairs_df.join(salt_counts_df, ["block", f"text_{side}"], "left")
        pairs_df = pairs_df.withColumn(f"slices_{side}", effective_num_salts).drop(
            "slices"
        )
    num_partitions = int(names_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for side in "ab":
        join_keys = ["block", f"text_{side}", "slice"]
        salt_values = F.sequence(F.lit(0), F.col(f"slices_{side}") - 1)
        exploded_df = pairs_df.withColumn("slice", F.explode(salt_values))
        ccns_df = salted_df.withColumnsRenamed({"ccn": side, "text": f"text_{side}"})
        pairs_df = (
            exploded_df.repartition(num_partitions, *join_keys)
            .join(ccns_df.hint("merge"), join_keys)
            .drop("slice")
        )
    is_reversed_pair = (F.col("text_a") == F.col("text_b")) & (F.col("a") > F.col("b"))
    return pairs_df.filter((F.col("a") != F.col("b")) & ~is_reversed_pair).select(
        "a", "b", "edits"
    )


def group_facilities_by_site(register_df: DataFrame) -> DataFrame:
    """Group CCNs that are transitively linked by a shared address or name within a city."""
    facilities_df = drop_null_ccn(register_df)
    match_values = F.array(
        folded(F.col("provider_address")), folded(F.col("provider_name"))
    )
    keys_df = materialize(
        facilities_df.select(
            "ccn",
            folded(F.col("provider_city")).alias("city"),
            F.posexplode(match_values).alias("kind", "clue"),
        )
        .dropna()
        .distinct(),
        "marks",
    )
    # Linking each CCN to the lowest CCN for its match key yields the same components as all pairs.
    match_cols = ["city", "kind", "clue"]
    anchors_df = keys_df.groupBy(match_cols).agg(F.min("ccn").alias("anchor"))
    members_df = connected_components(
        join_lookup(keys_df, anchors_df, match_cols), "ccn", "anchor"
    )

    sizes_df = members_df.groupBy("root").agg((F.count("*") + 1).alias("site_size"))
    roots_df = sizes_df.withColumn("node", F.col("root"))
    sites_df = join_lookup(members_df, sizes_df, ["root"]).unionByName(roots_df)
    return (
        facilities_df.select("ccn")
        .distinct()
        .join(sites_df.withColumnRenamed("node", "ccn"), "ccn", "left")
        .select(
            "ccn",
            F.coalesce("root", "ccn").alias("site_id"),
            F.coalesce("site_size", F.lit(1)).alias("site_size"),
        )
    )
