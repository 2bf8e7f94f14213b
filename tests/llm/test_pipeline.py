from __future__ import annotations

import corpus_pipeline
from shiftlake.llm import sparse_join
from shiftlake.sources.scratch import materialize
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_documents,
    make_prose,
    write_tables,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CONFLICTING_COLUMNS = (
    "kept",
    "fingerprint",
    "findings",
    "topic",
    "sampled",
    "token_ids",
    "n_tokens",
)


def test_each_stage_processes_previous_stage_output(spark, monkeypatch):
    monkeypatch.setattr(sparse_join, "fits_broadcast", lambda lookup: False)
    clean_texts = [make_prose(seed, 150) for seed in range(60)]
    # The password is a fake test value.
    text_with_secret = f"{make_prose(60, 150)} password=hunter2hunter2"
    rows = documents(
        [
            *clean_texts,
            text_with_secret,
            clean_texts[0],
            clean_texts[1].upper(),
            "short",
            "spam " * 200,
        ]
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    _, filtered_df, deduplicated_df, redacted_df, sampled_df, tokenized_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(63)]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(n,) for n in range(61)]
    expected = [*clean_texts, text_with_secret.replace("hunter2hunter2", "[SECRET]")]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected)
    )
    assert 15 < sampled_df.count() < 45 and sampled_df.exceptAll(redacted_df).isEmpty()
    assert collect_sorted_rows(tokenized_df, "doc_id") == collect_sorted_rows(
        sampled_df, "doc_id"
    )
    assert all(
        len(row.token_ids) == row.n_tokens > 150 for row in tokenized_df.collect()
    )


def test_each_stage_handles_edge_case_rows(spark, odd_docs):
    docs = with_conflicting_columns(odd_docs, *CONFLICTING_COLUMNS)
    counts = [
        len(stage(spark, docs, "").collect()) for _, stage in corpus_pipeline.STAGES
    ]
    input_count = len(edge_case_documents())
    assert counts[:3] == [13, input_count - 7, input_count]
    assert 0 < counts[3] < counts[4] == input_count


def test_empty_input(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, documents=no_docs)).collect()
        == []
    )
