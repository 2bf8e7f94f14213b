"""Resolve the file store's listing to one current file per folder and name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlake.operators.running import with_group_aggregate
from shiftlake.sources.file_store import FileStore
from shiftlake.sources.raw_zone import checked_load_date, land_files, landed_key
from shiftlake.sources.schemas import FEEDS, Feed
from shiftlake.sources.scratch import materialize


def _exclude_trashed(listing: DataFrame) -> DataFrame:
    return listing.filter(~F.col("trashed"))


def _explode_parent_folders(listing: DataFrame) -> DataFrame:
    """Each file once per folder that holds it."""
    entries = listing.withColumn("folder_id", F.explode(F.array_distinct("parents")))
    return entries.filter(F.col("folder_id").isNotNull())


def resolve_listing(listing: DataFrame) -> DataFrame:
    """Of several files of one name in a folder the last listed counts, whatever its stamp."""
    return (
        _explode_parent_folders(_exclude_trashed(listing))
        .groupBy("folder_id", "file_name")
        .agg(
            F.max_by(F.struct("file_id", "modified_time"), "list_pos").alias("last"),
            F.count("*").alias("name_records"),
        )
        .select("folder_id", "file_name", "last.*", "name_records")
    )


def resolve_listing_with_counts(listing: DataFrame) -> DataFrame:
    """The resolved listing, with the number of entries in each file's folder."""
    resolved = resolve_listing(listing)
    records = F.col("name_records")
    return with_group_aggregate(
        resolved, "folder_id", "file_name", F.sum, records, "folder_records"
    )


def current_files(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Each expected file with its current ``file_id`` and ``modified_time``, null if unlisted."""
    resolved = resolve_listing(listing).drop("name_records")
    return expected.join(resolved, ["folder_id", "file_name"], "left")


def fetch_contents(store: FileStore, files: DataFrame) -> DataFrame:
    """Add the ``content`` to each row whose ``file_id`` can be fetched; drop the others."""
    return store.contents.join(files, "file_id")


def fetch_current_files(store: FileStore) -> DataFrame:
    """The current content of every expected file that has one, each as a single piece."""
    # Stored first, so that the join knows which side is small and leaves the content in place.
    files = materialize(current_files(store.expected, store.listing), "current-files")
    return fetch_contents(store, files).withColumn("offset", F.lit(0).cast("long"))


def land_current_files(
    store: FileStore, root: str, load_date: str, feeds: Iterable[Feed] = FEEDS
) -> None:
    """Land the feeds' current files, changed or not, to fill a new raw zone. No stamp is saved."""
    files = fetch_current_files(store).filter(
        F.col("raw_prefix").isin([feed.prefix for feed in feeds])
    )
    key = landed_key(F.lit(checked_load_date(load_date)))
    land_files(files.withColumn("landed_key", key), root, store.root)


def diagnose_missing_files(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """The likeliest ``cause`` for each expected file that its folder does not list.

    In this order: it is in the folder but ``trashed``, it is there but ``misnamed`` in case or
    spacing, it is ``elsewhere`` in the store, or it was ``not_delivered``.
    """
    loose_name = F.replace(F.lower("file_name"), F.lit(" ")).alias("loose_name")
    in_folder = ["folder_id", "file_name"]
    clues = {
        "trashed": _explode_parent_folders(listing.filter("trashed")).select(in_folder),
        "misnamed": _explode_parent_folders(_exclude_trashed(listing)).select(
            "folder_id", loose_name
        ),
        "elsewhere": _exclude_trashed(listing).select("file_name"),
    }
    listed = (
        _explode_parent_folders(_exclude_trashed(listing)).select(in_folder).distinct()
    )
    missing = expected.join(listed, in_folder, "left_anti").select(
        *in_folder, loose_name
    )
    for cause, found in clues.items():
        marked = found.distinct().withColumn(cause, F.lit(cause))
        missing = missing.join(marked, found.columns, "left")
    cause = F.coalesce(*clues, F.lit("not_delivered"))
    return missing.select("file_name", "folder_id", cause.alias("cause"))
