"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from martkit.llm.corpus import read_documents, read_labels
from martkit.llm.secret_scan import find_secrets
from martkit.workspace import materialize, create_small_df
from tests.compare import collect_rows
from tests.llm.documents import documents, edge_case_rows


def results_by_stage(spark, docs, data_dir: str) -> dict[str, list]:
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
    return results


def write_data_folder(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(row[0], 1) for row in rows]
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_every_stage_takes_effect_on_sample_data(spark, sample_dir):
    results = results_by_stage(spark, read_documents(spark, sample_dir), sample_dir)
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    labels = read_labels(spark, sample_dir).collect()
    assert sum(
        (row.doc_id in id_counts["quality"]) == row.quality for row in labels
    ) > 0.98 * len(labels)
    assert id_counts["secrets"] == id_counts["near_duplicates"] < id_counts["quality"]
    assert len({row.text for row in results["near_duplicates"]}) == len(
        results["near_duplicates"]
    )
    assert any(find_secrets(row.text) for row in results["near_duplicates"])
    assert not any(
        find_secrets(row.text) or row.n_chars != len(row.text)
        for row in results["secrets"]
    )
    word_counts = {
        name: sum(len(row.text.split()) for row in results[name])
        for name in ("secrets", "mix")
    }
    assert word_counts["mix"] == pytest.approx(1.5 * word_counts["secrets"], rel=0.03)
    assert (
        Counter(row.doc_id for row in results["pack"] if row.piece == 0)
        == id_counts["mix"]
    )
    assert len({(row.doc_id, row.copy, row.piece) for row in results["pack"]}) == len(
        results["pack"]
    )


def test_every_stage_handles_edge_case_rows_with_extra_columns(
    spark, odd_docs, tmp_path
):
    data_dir = write_data_folder(spark, tmp_path, edge_case_rows())
    results = {
        name: stage(spark, odd_docs, data_dir) for name, stage in corpus_pipeline.STAGES
    }
    assert sum(row.piece == 0 for row in results.pop("pack").collect()) == len(
        edge_case_rows()
    )
    assert all(result.dtypes == odd_docs.dtypes for result in results.values())
    rows = {name: collect_rows(result) for name, result in results.items()}
    input_rows = set(collect_rows(odd_docs))
    assert all(
        rows[name] and set(rows[name]) <= input_rows
        for name in ("quality", "near_duplicates", "mix")
    )
    assert (
        len(rows["near_duplicates"]),
        len(rows["secrets"]),
        len(set(rows["secrets"]) - input_rows),
    ) == (10, 14, 1)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )
