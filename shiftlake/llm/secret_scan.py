"""Find credentials in versioned texts, scanning each unique blob once per rule version.

A version history contains the same content (blob) under many paths and versions, and is rescanned
whenever it grows or a rule changes. To make scans incremental, a ledger keyed by each blob's
SHA-256 records the rule versions applied and their findings. This module uses only built-in Spark
expressions.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftlake.llm.corpus import pack_rows, unpack_rows, sanitize_text
from shiftlake.llm.sparse_join import join_sparse
from shiftlake.operators.joins import join_lookup
from shiftlake.sources.commits import Commit, CommitLog
from shiftlake.sources.scratch import materialize, materialize_with_metrics
from shiftlake.sources.storage import join_path, unique_name

MASK = "[SECRET]"
_TABLE_SCHEMAS = {
    "scanned": "blob_id binary, rules array<string>",
    "findings": "blob_id binary, rule string, start long, secret_start long, end long",
}


@dataclass(frozen=True)
class Rule:
    """A secret detection rule based on a Java regex, matched left to right without overlaps.

    The pattern must not match the empty string. ``group`` is the capture group holding the secret
    and must end where the match ends. Matches with a secret shorter than ``min_length`` are
    discarded, but still consume the matched text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Version id hashed from the rule's fields, so an edited rule is reapplied to all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4),
)


class SecretLedger:
    """Record of scanned blobs and their findings, stored as append-only batches under ``folder``.

    A batch becomes visible only once committed, so an interrupted scan is safe to rerun. The
    ledger stores offsets, never the secrets themselves.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("there must be at least one rule, and no two of one kind")
        self._spark = spark
        self._folder = folder
        self._rules = tuple(rules)
        self._log = CommitLog(spark, join_path(folder, "_commits"))

    def scan(
        self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and add ``blob_id`` and ``findings`` to every row.

        ``key_cols`` identify a row, e.g. a path and a commit. Each finding has a ``kind`` and the
        code point offsets ``start``, ``secret_start`` and ``end`` (exclusive). Findings are sorted
        by start offset, then by rule order. Null and empty texts have no findings, and long texts
        are not truncated. Duplicate rows and null keys are preserved, and empty input gives empty
        output. Existing columns with the same names are overwritten.
        """
        self.update(versions, key_cols)
        blob_findings = materialize(self._findings_by_blob(), "findings")
        joined = join_lookup(
            pack_rows(versions, blob_id=_blob_id()), blob_findings, ["blob_id"]
        )
        findings = F.coalesce("findings", F.array())
        return unpack_rows(joined, blob_id=F.lower(F.hex("blob_id")), findings=findings)

    def redact(
        self,
        versions: DataFrame,
        key_cols: Sequence[str] = ("doc_id",),
        mask: str = MASK,
        length: str | None = None,
    ) -> DataFrame:
        """Replace each secret with ``mask``, preserving all input rows and columns.

        Overlapping secrets share a single mask. The column named by ``length`` is updated to the
        new character count. Rows without findings are unchanged, so null texts stay null.
        """
        self.update(versions, key_cols)
        blob_findings, metrics = materialize_with_metrics(
            self._findings_by_blob(), "findings", size=F.count("*")
        )
        joined = join_sparse(
            pack_rows(versions, blob_id=_blob_id()),
            blob_findings,
            ["blob_id"],
            metrics["size"],
        )
        joined = joined.withColumn("text", F.col("row.text"))
        masked = joined.withColumn(
            "masked", F.when(F.col("findings").isNotNull(), _mask_findings(mask))
        )
        updates = {"text": F.coalesce("masked", "text")}
        if length in versions.columns:
            updates[length] = F.coalesce(F.length("masked"), F.col("row")[length])
        return unpack_rows(masked, **updates)

    def update(self, versions: DataFrame, key_cols: Sequence[str] = ("doc_id",)) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        last_commit = self._log.latest()
        blob_locations = versions.select(
            _blob_id().alias("blob_id"), F.xxhash64(*key_cols).alias("place"), "text"
        )
        pending, metrics = materialize_with_metrics(
            self._unseen(blob_locations, last_commit),
            "unseen",
            blobs=F.count("*"),
            pairs=F.sum(F.size("rules")),
        )
        if not metrics["pairs"]:
            return 0

        # Fetch each blob's text from only one of its locations.
        blobs = join_sparse(
            blob_locations, pending, ["blob_id", "place"], metrics["blobs"]
        )
        blobs = blobs.filter(F.col("rules").isNotNull()).withColumn(
            "text", sanitize_text()
        )
        batch = unique_name("batch")
        self._apply_rules(blobs).write.parquet(
            join_path(self._folder, batch, "findings")
        )
        pending.drop("place").write.parquet(join_path(self._folder, batch, "scanned"))
        self._log.append(
            last_commit, batches=[*last_commit.details.get("batches", []), batch]
        )
        return metrics["pairs"]

    def _read(self, table: str, commit: Commit) -> DataFrame:
        batches = commit.details.get("batches", [])
        paths = [join_path(self._folder, batch, table) for batch in batches]
        return self._spark.read.schema(
            StructType.fromDDL(_TABLE_SCHEMAS[table])
        ).parquet(*paths)

    def _unseen(self, blob_locations: DataFrame, commit: Commit) -> DataFrame:
        """Return ``(blob_id, place, rules)`` for one location of each blob with pending rules."""
        combined = blob_locations.drop("text").unionByName(
            self._read("scanned", commit), True
        )
        blobs = combined.groupBy("blob_id").agg(
            F.min("place").alias("place"),
            *(
                F.bool_or(F.array_contains("rules", rule.version)).alias(
                    f"seen_{rule_index}"
                )
                for rule_index, rule in enumerate(self._rules)
            ),
        )
        pending_rules = [
            F.when(~F.col(f"seen_{rule_index}").eqNullSafe(True), rule.version)
            for rule_index, rule in enumerate(self._rules)
        ]
        pending = blobs.select(
            "blob_id", "place", F.array_compact(F.array(*pending_rules)).alias("rules")
        )
        return pending.filter(F.col("place").isNotNull() & (F.size("rules") > 0))

    def _apply_rules(self, blobs: DataFrame) -> DataFrame:
        """Return one row per finding. Offsets are cumulative sums of gap and match lengths."""
        match_lengths = F.concat(
            *(F.coalesce(_match_lengths(rule), F.array()) for rule in self._rules)
        )
        matches = blobs.select("blob_id", F.posexplode(match_lengths)).select(
            "blob_id", "pos", "col.*"
        )
        window = Window.partitionBy("blob_id", "rule").orderBy("pos")
        # Deduplicate matches: exact duplicate rows share a location, so all of them are fetched.
        matches = matches.distinct().withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(window)
        )
        return matches.filter("passes").select(
            "blob_id",
            "rule",
            (F.col("end") - F.col("length")).alias("start"),
            (F.col("end") - F.col("secret_length")).alias("secret_start"),
            "end",
        )

    def _findings_by_blob(self) -> DataFrame:
        """Return ``(blob_id, findings)`` for blobs with findings from the active rule versions."""
        all_findings = self._read("findings", self._log.latest())
        active_versions = [rule.version for rule in self._rules]
        rule_position = (
            F.array_position(F.lit(active_versions), F.col("rule"))
            .cast("int")
            .alias("number")
        )
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", rule_position, "secret_start", "end"))
        )
        kinds = F.lit([rule.kind for rule in self._rules])

        def resolve_kind(finding: Column) -> Column:
            offsets = (
                finding[name].alias(name) for name in ("start", "secret_start", "end")
            )
            return F.struct(
                F.element_at(kinds, finding["number"]).alias("kind"), *offsets
            )

        active_findings = all_findings.filter(F.col("rule").isin(active_versions))
        return active_findings.groupBy("blob_id").agg(
            F.transform(sorted_findings, resolve_kind).alias("findings")
        )


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of a rule's matches in ``text``.

    The result is null if there are no matches or the rule is not listed in the ``rules`` column.
    """
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def compute_lengths(segment: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(segment["gap"]).cast("long").alias("gap"),
            F.length(segment["match"]).alias("length"),
            F.length(segment["secret"]).alias("secret_length"),
            (F.length(segment["secret"]) >= rule.min_length).alias("passes"),
        )

    rule_applies = F.array_contains("rules", rule.version) & F.rlike("text", pattern)
    return F.when(
        rule_applies,
        F.transform(
            F.filter(segments, lambda s: s["match"].isNotNull()), compute_lengths
        ),
    )


def _mask_findings(mask: str) -> Column:
    """Mask the secrets listed in ``findings``. Cost scales with ``text`` length plus finding count.

    Start and end offsets are sorted independently, and text is kept wherever the n-th end precedes
    the next start. Slicing uses UTF-32, as UTF-8 needs a scan from the beginning for every offset.
    """
    text = sanitize_text()
    findings = F.col("findings")
    candidate_gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(findings["end"]), 0).alias("start"),
        F.array_append(F.sort_array(findings["secret_start"]), F.length(text)).alias(
            "end"
        ),
    )
    gaps = F.filter(candidate_gaps, lambda gap: gap["start"] <= gap["end"])

    def extract_gap(utf32_bytes: Column, gap: Column) -> Column:
        gap_bytes = F.substr(
            utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        # The decoder strips one leading byte-order mark, so prepend one to keep any in the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

    def join_with_mask(utf32_bytes: Column) -> Column:
        return F.array_join(
            F.transform(gaps, lambda gap: extract_gap(utf32_bytes, gap)), mask
        )

    # Bind the encoded text to a lambda argument so it is encoded once rather than once per gap.
    return F.transform(F.array(F.encode(text, "UTF-32")), join_with_mask)[0]
