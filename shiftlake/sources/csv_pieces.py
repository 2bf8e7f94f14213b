"""Read CSV files of any size as splits, each containing a header followed by complete records.

A newline ends a record only outside quotes, and the quote state at any offset depends on all the
preceding text. Large files are therefore read in two parallel passes over blocks. For each possible
parser start state, the first pass finds the block's first record boundary and its end state.
Propagating the state across blocks determines which result applies, and the second pass reads from
one boundary to the next. The splits thus yield exactly the same records as the whole file.
"""

from __future__ import annotations

import math
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlake.functions.csv_text import QUOTED, QUOTED_CONTENT
from shiftlake.sources.files import read_ranges
from shiftlake.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 8 * 1024**2

_MIN_BYTES_PER_TASK = 1024**2
_MAX_BYTES_PER_TASK = 128 * 1024**2
# Opening a file takes about as long as parsing this many bytes.
_OPEN_COST = 8 * 1024

# Parser states, each encoded as a prefix that produces it. The state after a quote in a quoted
# field is equivalent to field start: another quote re-enters quotes, and anything else is outside.
_FIELD_START, _UNQUOTED, _INSIDE = _STATES = ("", "x", '"')

# These patterns assume one character per byte. A quote opens a field only at its start.
_QUOTE_OR_FIELD = rf'(?<![^,\n]){QUOTED}|(?<=[^,\n])"'
_RECORD = rf'(?:[^"\n]++|{_QUOTE_OR_FIELD})*+\n'
_HEADER = rf"\A(?:\r?\n)*+{_RECORD}"
_ENDS_IN_QUOTES = rf'\A(?:[^"]++|{_QUOTE_OR_FIELD})*+"'
_STAYS_IN_QUOTES = rf'\A"{QUOTED_CONTENT}"?\z'
_BYTE_ORDER_MARK = "\xef\xbb\xbf"
_SPLITS_SCHEMA = "path string, size long, start long, end long, header binary"


def estimate_read_cost() -> Column:
    """Estimate a listed file's read cost in bytes. The total cost determines the task count."""
    return F.col("size") + _OPEN_COST


def plan_whole_file_splits(files: DataFrame) -> DataFrame:
    """Return a single split for each listed file."""
    return files.select(
        "path",
        "size",
        F.lit(0).cast("long").alias("start"),
        F.col("size").alias("end"),
        F.lit(b"").alias("header"),
    )


def plan_file_splits(files: DataFrame, root: str, total_cost: int) -> DataFrame:
    """Divide the listed files into splits of about ``PIECE_BYTES`` without opening smaller ones."""
    is_large = F.col("size") > PIECE_BYTES
    block_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(PIECE_BYTES))
    blocks = (
        files.filter(is_large)
        .select("path", "size", F.explode(block_offsets).alias("start"))
        .withColumn("end", F.least(F.col("start") + PIECE_BYTES, "size"))
    )
    scanned = _scan_blocks(read_ranges(_repartition_by_cost(blocks, total_cost), root))
    splits = scanned.groupBy("path").applyInArrow(
        _split_at_record_boundaries, _SPLITS_SCHEMA
    )
    return plan_whole_file_splits(files.filter(~is_large)).unionByName(
        materialize(splits, "pieces")
    )


def read_splits(splits: DataFrame, root: str, total_cost: int) -> DataFrame:
    """Read each split as ``(path, offset, content)``. The content starts with the file's header."""
    return read_ranges(_repartition_by_cost(splits, total_cost), root).select(
        "path",
        F.col("start").alias("offset"),
        F.concat("header", "content").alias("content"),
    )


def _repartition_by_cost(ranges: DataFrame, total_cost: int) -> DataFrame:
    """Repartition byte ranges according to their total read cost.

    Spark would otherwise size tasks by these tiny metadata rows, not by the bytes they refer to.
    """
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(total_cost / _MAX_BYTES_PER_TASK)
    max_tasks = math.ceil(total_cost / _MIN_BYTES_PER_TASK)
    return ranges.repartition(max(1, min_tasks, min(parallelism, max_tasks)))


def _scan_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's parse ``outcomes`` per start state and its first newline position."""

    def match_length(text: Column, pattern: str) -> Column:
        return F.length(F.regexp_substr(text, F.lit(pattern)))

    def compute_outcome(text: Column) -> Column:
        at_field_start = text.endswith(",") | text.endswith("\n")
        after_closing_quote = text.endswith('"') & F.concat(text, F.lit('"')).rlike(
            _ENDS_IN_QUOTES
        )
        end_state = (
            F.when(text.rlike(_ENDS_IN_QUOTES), _INSIDE)
            .when(at_field_start | after_closing_quote, _FIELD_START)
            .otherwise(_UNQUOTED)
        )
        return F.struct(
            end_state.alias("state"),
            match_length(text, rf"\A{_RECORD}").alias("record_end"),
            text.rlike(_STAYS_IN_QUOTES).alias("stays_inside"),
        )

    text = F.col("text")
    is_first_block = F.col("start") == 0
    # Replace the BOM with newlines to preserve byte offsets and let a quote open the first field.
    text_without_bom = F.overlay(text, F.lit("\n" * len(_BYTE_ORDER_MARK)), 1)
    has_bom = is_first_block & text.startswith(_BYTE_ORDER_MARK)
    header = F.when(
        is_first_block, F.substring("content", 1, match_length(text, _HEADER))
    )
    prefixed_texts = F.array(*(F.concat(F.lit(state), text) for state in _STATES))
    return (
        blocks.withColumn("text", F.decode("content", "ISO-8859-1"))
        .withColumn("text", F.when(has_bom, text_without_bom).otherwise(text))
        .select(
            "path",
            "size",
            "start",
            header.alias("header"),
            F.instr(text, "\n").alias("line_end"),
            F.transform(prefixed_texts, compute_outcome).alias("outcomes"),
        )
    )


def _split_at_record_boundaries(scanned: pa.Table) -> pa.Table:
    """Propagate parser state through one file and split at each block's first record boundary."""
    blocks = scanned.sort_by("start").to_pylist()
    state, offsets, quoted_run_start = _FIELD_START, [], 0
    for index, block in enumerate(blocks):
        outcome = block["outcomes"][_STATES.index(state)]
        offsets.append(outcome["record_end"] and outcome["record_end"] - len(state))
        state = outcome["state"]
        if not outcome["stays_inside"]:
            quoted_run_start = index + 1
    if state == _INSIDE:
        # An unterminated quote is treated as literal text, so every line after it is a record.
        offsets[quoted_run_start:] = [
            block["line_end"] for block in blocks[quoted_run_start:]
        ]

    path, size, header = (blocks[0][name] for name in ("path", "size", "header"))
    # A file is not split if its header does not end within the first block.
    boundaries = [
        block["start"] + offset
        for block, offset in zip(blocks[1:], offsets[1:])
        if offset and header
    ]
    split_points = [boundary for boundary in boundaries if boundary < size]
    return pa.Table.from_pylist(
        [
            dict(
                path=path,
                size=size,
                start=start,
                end=end,
                header=header if start else b"",
            )
            for start, end in zip([0, *split_points], [*split_points, size])
        ]
    )
