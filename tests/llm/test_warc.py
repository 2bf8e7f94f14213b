from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest

from shiftlake.llm import queries, warc
from shiftlake.llm.warc_records import compress_record, read_records
from shiftlake.named_queries import get_query_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_prose,
    write_tables,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    sample_data_dir,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FAKE_RECORD_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5


def record(block: bytes, **headers: str) -> bytes:
    return compress_record({"WARC-Type": "resource", **headers}, block, 6)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADERS, make_prose(0, 400_000)]
    rows = [
        (n, f"http://a.example/{n}\r\nWARC-Type: é", text)
        for n, text in enumerate(texts)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), "payload", "digest"
    )
    warc.write_archives(
        pages_df, str(tmp_path), warc.ArchiveSettings(archive_bytes=1_500)
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) > 2
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "pages-lost.warc.gz").write_bytes(record(b"lost")[:-9])

    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert len(records) == len(texts)
    for row in records:
        page_id = int(row.headers["warc-page-id"])
        assert (row.error, row.payload) == (None, (texts[page_id] or "").encode())
        assert row.headers["warc-target-uri"].endswith("%0D%0AWARC-Type:%20é")
        bytes_from_offset = (tmp_path / row.archive).read_bytes()[row.offset :]
        member = zlib.decompressobj(31).decompress(bytes_from_offset)
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_duplicate_payloads_become_revisit_records_of_lowest_page_id(
    spark, tmp_path, as_if_large
):
    texts = [
        "é" * 50,
        "x" * 99,
        None,
        "",
        make_prose(1, 200),
        make_prose(1, 200),
        make_prose(1, 200),
    ] * 30
    rows = [
        (500 - n, None, text) for n, text in enumerate([*texts, make_prose(2, 200)])
    ]
    data_dir = write_tables(
        tmp_path, pages=spark.createDataFrame([*rows, *rows[-9:]], PAGES_SCHEMA)
    )
    result_df = queries.warc_round_trip(spark, data_dir)
    assert result_df.filter("record_type = 'revisit'").count() > 100
    assert_same_rows(
        result_df.toArrow(), run_sql(get_query_sql(queries.warc_round_trip), data_dir)
    )


def test_deduplication_orders_null_page_ids_last(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(None, None, "x" * 100), (7, "", "x" * 100)], PAGES_SCHEMA
    )
    rows_by_id = collect_by_id(
        queries.warc_round_trip(spark, write_tables(tmp_path, pages=pages_df)),
        "page_id",
    )
    assert (rows_by_id[None].refers_to, rows_by_id[None].payload_bytes) == (7, 100)
    assert rows_by_id[7].record_type == "response"


# These records are corrupted on purpose.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            replace_in_gzip_member(record(b"block"), b"\nblock", b"\nblack"),
            "wrong block digest",
        ),
        (
            record(b"block", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "wrong payload digest",
        ),
        (
            replace_in_gzip_member(record(b"block"), b"Length: 5", b"Length: 4"),
            "does not end at",
        ),
        (
            replace_in_gzip_member(record(b"block"), b"Length: 5", b"Length: 50"),
            "ends before",
        ),
        (
            replace_in_gzip_member(record(b"block"), b"Length: 5", b"Length: -5"),
            "no valid Content-Length",
        ),
        (record(b"block")[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"prose\r\n\r\n"), "no WARC header"),
        (b"junk \x1f\x8b\x08 junk" * 5_000, "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_once_and_continues(damaged, error):
    first, corrupt, last = read_records(
        io.BytesIO(record(b"first") + damaged + record(b"last"))
    )
    assert (first.payload, corrupt.payload, last.payload) == (b"first", None, b"last")
    assert error in corrupt.error and last.offset == corrupt.offset + len(damaged)


def test_truncated_file_never_yields_incorrect_payload():
    payload = random.Random(0).randbytes(600)
    member = record(payload)
    for length in range(1, len(member)):
        first, truncated = read_records(io.BytesIO(member + member[:length]))
        assert (first.payload, truncated.payload) == (payload, None) and truncated.error


def test_discovers_and_validates_third_party_archives(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    orphan_headers = {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"}
    (tmp_path / "crawl.warc.gz").write_bytes(
        record(b"body", **{"WARC-Payload-Digest": f"sha1:{digest}"})
        + record(b"", **orphan_headers)
    )
    pages_df = warc.page_records(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(pages_df, "record_type", "payload_bytes", "error") == [
        ("resource", 4, None),
        ("revisit", None, "the response that it revisits is missing"),
    ]


def test_round_trip_on_sample_and_empty_tables(spark, tmp_path):
    assert_matches_sql(spark, queries.warc_round_trip, sample_data_dir("sf0.001"))
    data_dir = write_tables(tmp_path, pages=spark.createDataFrame([], PAGES_SCHEMA))
    assert queries.warc_round_trip(spark, data_dir).collect() == []
