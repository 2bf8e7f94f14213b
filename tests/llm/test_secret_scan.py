from __future__ import annotations

import random
import re
from hashlib import sha256

from shiftlake.llm import queries
from shiftlake.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from shiftlake.sources.commits import CommitLog
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_documents,
    write_tables,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows, stopped_at

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
HISTORY_SCHEMA = "path string, revision int, text string"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def scan_secret_kinds(ledger: SecretLedger, history_df) -> list[tuple]:
    return collect_sorted_rows(
        ledger.scan(history_df, ["path", "revision"]),
        "path",
        "revision",
        "findings.kind",
    )


def test_query_matches_reference_scan(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "paſsword",
        "=",
        " : ",
        "'",
        "abc",
        "😀é",
        " ",
        "\n",
        "AKIA",
    ]
    fragments += ["token=token", ACCESS, HEX[:23], HEX]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(300)]
    texts += [f"secret={HEX}"] * 150 + [f"é {ACCESS} " * 3_000]
    rows = edge_case_documents() + documents(texts, start=100)
    rows += rows[-2:]

    expected = []
    for doc_id, text, *_ in rows:
        spans = reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "findings", "blob_id", "rules"
    )
    result = queries.secret_findings(spark, write_tables(tmp_path, documents=docs))
    assert sorted(collect_sorted_rows(result), key=str) == sorted(expected, key=str)
    assert not re.search("Python|Arrow|Pandas|RDD", get_query_plan(result))


def test_scans_only_new_content_and_rule_versions(spark, tmp_path):
    rows = [
        ("a", 1, ACCESS),
        ("b", 1, ACCESS),
        ("a", 2, "removed"),
        ("c", 1, "pin 1234"),
    ]
    history_df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    keys = ["path", "revision"]
    extended_df = history_df.union(
        spark.createDataFrame([("a", 3, ACCESS), ("d", 1, HEX)], HISTORY_SCHEMA)
    )
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    assert [
        ledger.update(df, keys) for df in (history_df, history_df, extended_df)
    ] == [9, 0, 3]

    rules = [
        *BASE_RULES[:2],
        Rule("hex", "[0-9a-f]{40,}"),
        Rule("pin", r"pin (\d+)", 1),
    ]
    updated_ledger = SecretLedger(spark, str(tmp_path), rules)
    assert updated_ledger.update(extended_df, keys) == 8
    assert scan_secret_kinds(updated_ledger, extended_df) == [
        ("a", 1, ["access"]),
        ("a", 2, []),
        ("a", 3, ["access"]),
        ("b", 1, ["access"]),
        ("c", 1, ["pin"]),
        ("d", 1, []),
    ]


def test_retry_after_interrupted_scan_does_not_duplicate_findings(spark, tmp_path):
    history_df = spark.createDataFrame([("a", 1, HEX)], HISTORY_SCHEMA)
    ledger = SecretLedger(spark, tmp_path)
    with stopped_at(CommitLog, "append"):
        scan_secret_kinds(ledger, history_df)
    assert scan_secret_kinds(ledger, history_df) == [("a", 1, ["hex"])]


def test_redacts_only_secrets(spark, tmp_path):
    expected_by_input = {
        None: None,
        "token=abc is too short": "token=abc is too short",
        f"😀 token = 'x{HEX}y' and {ACCESS}": "😀 token = '[SECRET]' and [SECRET]",
        f"{HEX} at db://me:hunter2@host": "[SECRET] at db://me:[SECRET]@host",
        "a -----BEGIN EC PRIVATE KEY-----\nQUJD\n-----END EC PRIVATE KEY----- b": "a [SECRET] b",
        f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}!": "[SECRET]!",
    }
    docs = with_conflicting_columns(
        table(spark, expected_by_input), "findings", "masked", "place"
    )
    result = SecretLedger(spark, str(tmp_path)).redact(docs, length="n_chars")
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result, *docs.columns[:5]) == documents(
        expected_by_input.values()
    )


def test_redacting_nested_and_adjacent_secrets_preserves_surrounding_text(
    spark, tmp_path
):
    expected_by_input = {
        f"token=x{HEX}y{HEX}z{ACCESS}w end": "token=[SECRET] end",
        f"{HEX}{ACCESS}": "[SECRET][SECRET]",
        f"\ufeff{HEX}\ufeff\x00{HEX}\ufffe😀": "\ufeff[SECRET]\ufeff\x00[SECRET]\ufffe😀",
    }
    result = SecretLedger(spark, str(tmp_path)).redact(
        table(spark, expected_by_input), length="n_chars"
    )
    assert collect_sorted_rows(result) == documents(expected_by_input.values())


def test_redacts_all_secrets_in_large_credential_dump(spark, tmp_path):
    dump = "".join(f"usér{n} password=made-up-{n}\n" for n in range(100_000))
    result = SecretLedger(spark, str(tmp_path)).redact(table(spark, [dump]))
    assert result.first().text == re.sub(r"made-up-\d+", "[SECRET]", dump)


def test_empty_input(spark, no_docs, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(no_docs).collect() == []
