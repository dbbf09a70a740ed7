"""Mix sources to target weights with pivotal dependent rounding, using only built-in Spark functions.

Every document in a source has the same expected, fractional copy count. Pivotal rounding (Deville and
Tillé, 1998) converts these to integers: it randomly reallocates words between two documents until one has an
integer count, preserving each expected value and their total. These pairwise steps run as a parallel tree reduction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martkit.llm import corpus
from martkit.operators.joins import inner_join, lookup
from martkit.operators.numbering import with_row_index
from martkit.workspace import materialize, materialize_with_metrics

FAN_IN = 64

_UNIT_KEY_COLUMNS = ["source_key", "id_key"]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    indexed = with_row_index(sources, [asc_nulls_last("source")], "place")
    weight_index = (col("place") % len(weights)).cast("int")
    return indexed.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute each document's copy count so that per-source word counts are proportional to `weights`.

    A budget of `scale` times the total word count is allocated by weight. Each target is capped at `max_copies`
    times the source size, and the excess is redistributed. Returns one row per input row: `doc_id`, `source`,
    `size` (words), `source_size`, `target`, `copies` and `taken` (words). Each source is within half a document
    of its target, because its last fractional count is rounded to the nearest integer. The result depends on
    `seed`, not on partitioning.

    Null is treated as a regular source, and missing weights default to 0. Null and empty texts have size 0 and
    are sampled at their source's rate. Rows with the same source and id, including nulls, all contribute their
    words and get the same copy count. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    size = corpus.word_count()
    doc_sizes = materialize(
        docs.select(*_unit_keys(), corpus.doc_id(), "source", size.alias("size")),
        "sizes",
    )
    units = materialize(
        doc_sizes.groupBy(*_UNIT_KEY_COLUMNS).agg(F.sum("size").alias("mass")), "units"
    )
    source_sizes = units.groupBy("source_key").agg(
        F.sum("mass").alias("source_size"), count("*").alias("units")
    )
    source_weights = weights.groupBy(_unit_keys()[0]).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0}),
        "sources",
        words=coalesce(F.sum("source_size"), lit(0)),
        units=coalesce(F.max("units"), lit(0)),
    )
    targets = _allocate_word_budget(sources, scale * metrics["words"], max_copies)
    copies = _round_copies(
        lookup(units, targets, "source_key"), metrics["units"], seed, fan_in
    )
    plan = inner_join(doc_sizes, materialize(copies, "copies"), _UNIT_KEY_COLUMNS)
    plan = lookup(
        plan, targets.select("source_key", "source_size", "target"), "source_key"
    )
    sampled_words = col("copies") * col("size")
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words.alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count in `plan`, the output of `plan_mix`.

    The join on source and id is null-safe. Duplicate rows are each replicated, and rows missing from the plan
    are dropped. Text and other columns pass through unchanged. Empty input returns an empty DataFrame.
    """
    copies = plan.filter(col("copies") > 0).select(*_unit_keys(), "copies").distinct()
    rows = lookup(
        docs.select(*_unit_keys(), corpus.row_as_struct(docs).alias("row")),
        copies,
        _UNIT_KEY_COLUMNS,
        "inner",
    )
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _unit_keys() -> list[Column]:
    """Encode the source and document id as non-null join keys."""
    values = (col("source").cast("string"), corpus.doc_id().cast("string"))
    return [
        coalesce(concat(lit("="), value), lit("")).alias(name)
        for value, name in zip(values, _UNIT_KEY_COLUMNS)
    ]


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources use the rest."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        used, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (used or 0.0)) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(weight * level, cap)).drop(
                "weight"
            )
        level = next_level


def _round_copies(
    units: DataFrame, max_units_per_source: int, seed: int, fan_in: int
) -> DataFrame:
    """Compute integer `copies` for each sampling unit by tree reduction, with about `fan_in` children per node."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    unit_hash = xxhash64(*_UNIT_KEY_COLUMNS, lit(seed))
    # Give zero-word units a tiny mass so they can be sampled without changing the other units' probabilities.
    mass = greatest(col("mass").cast("double"), lit(2.0**-10))
    share = struct(
        unit_hash.alias("draw"),
        "id_key",
        floor(rate).alias("whole"),
        mass.alias("mass"),
        ((rate - floor(rate)) * mass).alias("held"),
    )
    leaf = pmod(unit_hash, ceil(col("units") / fan_in))
    fractional = units.select("source_key", leaf.alias("node"), share.alias("share"))
    rounded_dfs, num_nodes = [], max_units_per_source
    while num_nodes > 1:
        shares = array_sort(collect_list("share"))
        level = fractional.groupBy("source_key", "node").agg(shares.alias("shares"))
        level = materialize(
            level.select(
                "source_key", "node", _pivotal_sample(col("shares")).alias("outcome")
            ),
            "duels",
        )
        rounded_dfs.append(
            level.select("source_key", explode("outcome.decided").alias("share"))
        )
        parent = floor(col("node") / fan_in)
        fractional = level.select(
            "source_key", parent.alias("node"), col("outcome.open").alias("share")
        )
        num_nodes = -(-num_nodes // fan_in)
    shares = reduce(DataFrame.union, rounded_dfs, fractional.drop("node"))
    copies = col("share.whole") + F.round(col("share.held") / col("share.mass")).cast(
        "bigint"
    )
    return shares.select("source_key", "share.id_key", copies.alias("copies"))


def _pivotal_sample(shares: Column) -> Column:
    """Run sequential pivotal sampling. Return the rounded shares as `decided` and the remaining one as `open`."""
    initial_state = struct(
        shares[0].alias("open"), F.slice(shares, 1, 0).alias("decided")
    )
    return aggregate(
        F.slice(shares, 2, F.size(shares)),
        initial_state,
        _pivotal_step,
        lambda outcome: outcome,
    )


def _pivotal_step(outcome: Column, second: Column) -> Column:
    first = outcome["open"]
    total = first["held"] + second["held"]
    upper = least(first["mass"], total)
    lower = greatest(lit(0.0), total - second["mass"])
    uniform_draw = shiftrightunsigned(
        xxhash64(first["draw"], second["draw"]), 11
    ) / float(1 << 53)

    def apply_allocation(allocation: Column) -> Column:
        left = first.withField("held", allocation)
        right = second.withField("held", total - allocation)
        is_left_rounded = (allocation <= 0) | (allocation >= first["mass"])
        return struct(
            when(is_left_rounded, right).otherwise(left).alias("open"),
            array_append(
                outcome["decided"], when(is_left_rounded, left).otherwise(right)
            ).alias("decided"),
        )

    allocation = when(
        uniform_draw * (upper - lower) < first["held"] - lower, upper
    ).otherwise(lower)
    return transform(array(allocation), apply_allocation)[0]
