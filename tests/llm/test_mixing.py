"""Tests for per-source mix targets against a reference implementation, and for pivotal rounding invariants."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
import xxhash

from martkit.llm import corpus, mixing, queries
from martkit.workspace import create_small_df
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.llm.documents import documents, edge_case_rows


def count_words(text: str | None) -> int:
    return len(re.findall(corpus.WORD_PATTERN, text or ""))


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_near_targets(plan, rows) -> None:
    doc_sizes = defaultdict(Counter)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        doc_sizes[source][doc_id] += count_words(text)
        source_sizes[source] += count_words(text)
    targets = reference_targets(source_sizes)
    expected = [
        (
            doc_id,
            source,
            count_words(text),
            source_sizes[source],
            float(targets[source]),
        )
        for doc_id, text, source in rows
    ]
    assert_rows(
        [
            (row.doc_id, row.source, row.size, row.source_size, row.target)
            for row in plan
        ],
        expected,
    )
    for row in plan:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert not row.source_size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max(doc_sizes[source].values()) / 2 + 0.01
        for source in source_sizes
    )


def test_handles_edge_case_rows(odd_docs):
    plan = queries.compute_mix_plan(odd_docs)
    assert_near_targets(plan.collect(), edge_case_rows())
    copies = {(row.doc_id, row.source): row.copies for row in plan.collect()}
    expected = [
        tuple(row)
        for row in odd_docs.collect()
        for _ in range(copies[row.doc_id, row.source])
    ]
    assert_rows(mixing.apply_mix(odd_docs, plan), expected)


def test_handles_empty_input(no_docs):
    mixed = mixing.apply_mix(no_docs, queries.compute_mix_plan(no_docs))
    assert mixed.columns == no_docs.columns and mixed.count() == 0


def test_deep_tree_preserves_totals_and_sampling_rates_across_partitionings(
    spark, as_if_large
):
    rows = [
        (
            doc_id,
            "w " * (1 + 39 * (doc_id % 2)),
            "hot" if doc_id % 5 else f"s{doc_id % 3}",
        )
        for doc_id in range(3000)
    ]
    docs = documents(spark, rows)
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    plan = mixing.plan_mix(docs, weights, 1.5, fan_in=8).collect()
    assert_near_targets(plan, rows)
    for size in (1, 40):
        hot_rows = [row for row in plan if row.source == "hot" and row.size == size]
        rate = hot_rows[0].target / hot_rows[0].source_size
        assert 0.1 < rate % 1 < 0.9 and sum(row.copies for row in hot_rows) / len(
            hot_rows
        ) == pytest.approx(rate, abs=0.05)
    assert_rows(
        mixing.plan_mix(docs.repartition(5), weights, 1.5, fan_in=8), map(tuple, plan)
    )


def test_excludes_unweighted_source_and_respects_max_copies(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c d e", "y")])
    plan = mixing.plan_mix(
        docs,
        create_small_df(spark, [("x", 1.0)], "source string, weight double"),
        9,
        max_copies=3,
    )
    assert sorted(collect_rows(plan.select("doc_id", "target", "copies"))) == [
        (1, 6.0, 3),
        (2, 0.0, 0),
    ]


def test_sample_data_meets_targets_without_python_udfs(spark, sample_dir):
    plan = queries.build_source_mix_report(spark, sample_dir)
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_near_targets(plan.collect(), rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan))


def spark_hash(*values: bytes | int) -> int:
    """Reproduce Spark's `xxhash64` for binary and bigint values."""
    state = 42
    for value in values:
        data = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def reference_copy_counts(
    sizes: dict[int, int], rate: float, fan_in: int
) -> dict[int, int]:
    """Compute copy counts for source 'web' with seed 0 by pivotal rounding, one pair at a time."""
    hashes = {
        doc_id: spark_hash(b"=web", b"=%d" % doc_id, bytes(4)) for doc_id in sizes
    }
    residuals = {doc_id: rate % 1 * size for doc_id, size in sizes.items()}
    node_by_doc = {
        doc_id: hashes[doc_id] % math.ceil(len(sizes) / fan_in) for doc_id in sizes
    }
    while len(node_by_doc) > 1:
        pivot_by_node = {}
        for second in sorted(node_by_doc, key=hashes.get):
            first = pivot_by_node.setdefault(node_by_doc[second], second)
            if first != second:
                total = residuals[first] + residuals[second]
                draw = spark_hash(hashes[first], hashes[second]) % 2**64 / 2**64
                upper = min(sizes[first], total)
                lower = max(0, total - sizes[second])
                residuals[first] = (
                    upper
                    if draw * (upper - lower) < residuals[first] - lower
                    else lower
                )
                residuals[second] = total - residuals[first]
                pivot_by_node[node_by_doc[second]] = (
                    first if 0 < residuals[first] < sizes[first] else second
                )
        node_by_doc = {doc_id: node // fan_in for node, doc_id in pivot_by_node.items()}
    return {
        doc_id: int(rate) + (2 * residuals[doc_id] >= size)
        for doc_id, size in sizes.items()
    }


def test_copy_counts_match_sequential_pivotal_rounding(spark):
    sizes = {doc_id: 4 * (1 + doc_id * doc_id % 11) for doc_id in range(100)}
    docs = documents(
        spark, [(doc_id, "word " * size) for doc_id, size in sizes.items()]
    )
    plan = mixing.plan_mix(
        docs,
        create_small_df(spark, [("web", 1.0)], "source string, weight double"),
        1.25,
        fan_in=5,
    )
    assert dict(plan.select("doc_id", "copies").collect()) == reference_copy_counts(
        sizes, 1.25, fan_in=5
    )
