"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage consumes the output of the previous one, and all but the last return documents. Every
stage tolerates nulls, empty or very long texts, duplicate rows, extra columns and empty input; see
the underlying operator for how each case is handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from martkit.llm import jaccard_join, mixing, packing, quality, queries, secret_scan
from martkit.llm.corpus import read_documents, read_labels
from martkit.session import build_session
from martkit.workspace import cleanup_scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on the `labels` table in `data_dir` and drop the documents it rejects."""
    return quality.filter_by_quality(
        docs, queries.train_quality_classifier(docs, read_labels(spark, data_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials in every document without dropping any rows."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to twice to reach the target source weights. Copies keep the original ID."""
    return mixing.apply_mix(docs, queries.compute_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every chunk of every document copy to a training sequence, and add a copy index."""
    return packing.add_copy_index(queries.compute_packing_layout(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, then clean up its intermediate results."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the layout of the training sequences",
    )
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.data).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
