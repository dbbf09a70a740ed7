"""Entry points that run the corpus operators on a data directory with the project's standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from martkit.llm import (
    jaccard_join,
    language_model,
    mixing,
    packing,
    quality,
    search,
    secret_scan,
    suffix_dedup,
    token_counts,
    token_files,
)
from martkit.llm.corpus import in_fold, read_documents, read_labels
from martkit.llm.vocabularies import tokenizer_path
from martkit.workspace import new_folder

CONTEXT_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_COPIES = 2
QUERY_EVERY = 50
FILE_END_ID = 2


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. One of seven folds is marked `held_out` and excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, with a digest of the remainder."""
    return suffix_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def build_packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return compute_packing_layout(read_documents(spark, data_dir))


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Compute the layout reported by `build_packing_report` for any DataFrame of documents."""
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), CONTEXT_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents with Jaccard similarity >= 0.8."""
    return jaccard_join.cluster_near_duplicates(read_documents(spark, data_dir))


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per fixed pattern, a digest of those matches, and the spans of all secrets.

    Pattern spans cover the full match, so an assignment's span starts at the credential keyword.
    """
    kind_order = lit([*secret_scan.PATTERN_KINDS, secret_scan.LITERAL_KIND])

    def expand_to_full_match(span: Column) -> Column:
        start = (span["start"] - span["lead"]).alias("start")
        kind = span["kind"]
        return struct(
            start,
            array_position(kind_order, kind),
            kind.alias("kind"),
            span["end"].alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    scanned = secret_scan.scan_secrets(read_documents(spark, data_dir))
    return scanned.withColumn(
        "spans", sort_array(transform("spans", expand_to_full_match))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def build_source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    plan = compute_mix_plan(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def compute_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute the mix plan used by `build_source_mix_report` for any DataFrame of documents."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_COPIES
    )


def find_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for every 50th document, using its full text as the query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_EVERY == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(docs), queries)


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality score, holding out a quarter of the labels to evaluate the classifier."""
    docs = read_documents(spark, data_dir)
    scores = quality.score_quality(
        docs, train_quality_classifier(docs, read_labels(spark, data_dir))
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", predicted.alias("predicted")
    )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train the classifier used by `compute_quality_scores`."""
    return quality.fit_quality_model(docs, labels.filter(~in_fold(2, 4)))


def export_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to binary files, then read them back and return each document's offset and checksum."""
    output_dir = output_dir or new_folder(spark, "token-files")
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(PACKING_TOKENIZER), FILE_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
