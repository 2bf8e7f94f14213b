"""Synthetic text and edge-case documents for tests."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es or nt ea ti st ing ly wh".split(),
    "fr": "é è ou eau ai que ment le ier ç eux oi tre elle vi pa".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая".split(),
    "uk": "ї є ння ці ть ві ґа що ій ює".split(),
}


def make_prose(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!! ́",
    "word",
    "Two WORDS",
    "nul\x00inside and no\xa0break spaces\x1c here\x85 too",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ étude ﬁn 日本語のテキスト 😀👩‍👩‍👧 \U0001e922᷶",
    "line\nline\n\n\n \n \nline\r\nline",
    "x" * 20_000,
    "spam " * 3_000,
]


def documents(texts, start: int = 0) -> list[tuple]:
    return [
        (doc_id, text, "en", f"src{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts, start)
    ]


def edge_case_documents() -> list[tuple]:
    """Return rows covering edge-case and very long texts, duplicates (text, row, ID) and nulls."""
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 60_000),
        *(make_prose(seed % 6 + 1, 120) for seed in range(9)),
    ]
    rows = documents(texts)
    return [
        *rows,
        rows[-4],
        (rows[-1][0], make_prose(20, 90), None, None, None),
        (None, make_prose(21, 90), "fr", "src0", None),
        (None, None, None, None, None),
    ]


def table(spark: SparkSession, texts) -> DataFrame:
    return spark.createDataFrame(documents(texts), DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    column_names = {
        "row",
        "count",
        "_salt",
        "_slices",
        "col",
        "pos",
        "a.b",
        *extra_columns,
    }
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in sorted(column_names))
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    return {row[id_column]: row for row in df.collect()}


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
