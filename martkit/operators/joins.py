"""Equi-joins that handle data skew by salting hot keys.

A pass over the key columns materializes a table of hot keys, which is joined to both sides. For each hot key, rows on
the larger side are distributed across several salts and rows on the other side are replicated once per salt, so every
pair still matches exactly once. A side is broadcast only below the session's `spark.sql.autoBroadcastJoinThreshold`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType

from martkit.functions.text import column
from martkit.sizes import estimated_bytes, setting_bytes
from martkit.workspace import materialize_with_metrics

ROWS_PER_SALT = 10_000
# The join work of the skewed keys is split into at most this many equal chunks. Fewer keys than that can exceed one
# chunk, so every hot key is salted while the broadcast hot key table stays within a few megabytes.
MAX_PIECES = 1 << 18

_SALT = "__salt"
_SALTS = "__salts"
_HASH = "__hash"
_SPREADS_LEFT = "__spreads_left"
_CELL_BYTES = 16

# Maps each join key to the common type that both sides are cast to before hashing.
KeyTypes = Mapping[str, DataType]


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    keep_key: bool = True,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys. Null keys never match and duplicate keys multiply rows.

    The result has the columns of `left` followed by the non-key columns of `right`; `keep_key=False` drops
    the join keys. Salts are hashed from all atomic columns, so drop unneeded columns before the join.
    """
    keys = _key_names(on)
    has_key = reduce(and_, (column(key).isNotNull() for key in keys))
    left = left.filter(has_key)
    right = right.filter(has_key)
    if _will_be_broadcast(left) or _will_be_broadcast(right):
        joined = _join(left, right, keys, "inner")
    else:
        key_types = _resolve_key_types(keys, left, right)
        joined = _salted_join(
            left,
            right,
            key_types,
            "inner",
            _find_hot_keys(key_types, rows_per_salt, left, right),
        )
    return joined if keep_key else joined.drop(*keys)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    row_count: str | None = None,
) -> DataFrame:
    """Enrich `rows` with the columns of `lookup_df`, which must have one row per join key.

    `lookup_df` is materialized and measured first. If it is small, it is broadcast and `rows` is not shuffled.
    If `row_count` names a column of `lookup_df` with each key's count in `rows`, hot keys are read from it,
    which saves a pass over `rows`. In that case only rare keys may be missing from `lookup_df`.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"lookup joins are 'left' or 'inner', not {how!r}")
    keys = _key_names(on)
    materialized, metrics = materialize_with_metrics(
        lookup_df, "lookup", bytes=_total_bytes(lookup_df)
    )
    if metrics["bytes"] <= get_broadcast_threshold(rows.sparkSession):
        return _join(rows, broadcast(materialized), keys, how)
    key_types = _resolve_key_types(keys, rows, materialized)
    hot_keys = (
        _find_hot_keys_from_counts(key_types, rows_per_salt, materialized, row_count)
        if row_count
        else _find_hot_keys(key_types, rows_per_salt, rows)
    )
    return _salted_join(rows, materialized, key_types, how, hot_keys, hint="merge")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if automatic broadcasts are disabled."""
    return setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast `df` based on its size estimate. Without a shuffle, no salting is needed."""
    return estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def _total_bytes(df: DataFrame) -> Column:
    """Build an aggregate estimating the in-memory size of `df`. Compressed size on disk can be many times smaller."""
    byte_lengths = (
        coalesce(octet_length(column(name).cast("string")), lit(0))
        for name in df.columns
    )
    row_bytes = reduce(
        add, byte_lengths, lit(_CELL_BYTES * len(df.columns)).cast("bigint")
    )
    return coalesce(F.sum(row_bytes), lit(0))


def _key_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _resolve_key_types(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> KeyTypes:
    """Resolve each join key's common type by union coercion, since equal values of different types hash differently."""
    unioned = left.select(*map(column, keys)).union(right.select(*map(column, keys)))
    return {key: field.dataType for key, field in zip(keys, unioned.schema)}


def _key_hash(key_types: KeyTypes) -> Column:
    return xxhash64(*(column(key).cast(dtype) for key, dtype in key_types.items()))


def _find_hot_keys(
    key_types: KeyTypes,
    rows_per_salt: int,
    left: DataFrame,
    right: DataFrame | None = None,
) -> DataFrame | None:
    """Return each hot key's hash, its salt count and the side to distribute, or None if there are no hot keys.

    A key's work is its number of output pairs, so a key that is moderately frequent on both sides is also hot.
    """
    hashes = left.select(_key_hash(key_types).alias(_HASH), lit(True).alias("is_left"))
    if right is not None:
        hashes = hashes.union(right.select(_key_hash(key_types), lit(False)))
    is_left = col("is_left")
    sizes = hashes.groupBy(_HASH).agg(
        count_if(is_left).alias("left"), count_if(~is_left).alias("right")
    )
    return _compute_salt_counts(sizes, rows_per_salt)


def _find_hot_keys_from_counts(
    key_types: KeyTypes, rows_per_salt: int, lookup_df: DataFrame, row_count: str
) -> DataFrame | None:
    """Find hot keys like `_find_hot_keys`, using precomputed row counts per key for the left side."""
    candidates = lookup_df.filter(column(row_count) > rows_per_salt).groupBy(
        _key_hash(key_types).alias(_HASH)
    )
    return _compute_salt_counts(
        candidates.agg(F.sum(column(row_count)).alias("left"), lit(0).alias("right")),
        rows_per_salt,
    )


def _compute_salt_counts(sizes: DataFrame, rows_per_salt: int) -> DataFrame | None:
    pair_count = col("work")
    sizes = sizes.withColumn(
        "work", greatest("left", lit(1.0)) * greatest("right", lit(1.0))
    )
    candidates, metrics = materialize_with_metrics(
        sizes.filter(pair_count > rows_per_salt), "hot-keys", work=F.sum(pair_count)
    )
    if metrics["work"] is None:
        return None
    pairs_per_salt = max(rows_per_salt, metrics["work"] / MAX_PIECES)
    num_salts = least(
        ceil(pair_count / pairs_per_salt), greatest("left", "right")
    ).cast("int")
    hot_keys = candidates.filter(pair_count > pairs_per_salt)
    return broadcast(
        hot_keys.select(
            _HASH,
            num_salts.alias(_SALTS),
            (col("left") >= col("right")).alias(_SPREADS_LEFT),
        )
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key_types: KeyTypes,
    how: str,
    hot: DataFrame | None,
    hint: str | None = None,
) -> DataFrame:
    join_keys = list(key_types)
    if hot is not None:
        left = _with_salt(left, key_types, hot, is_left=True)
        right = _with_salt(right, key_types, hot, is_left=False)
        join_keys.append(_SALT)
    return _join(left, right.hint(hint) if hint else right, join_keys, how).drop(_SALT)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`, preserving the column order of `left`."""
    return left.join(right, list(keys), how).select(
        *map(column, left.columns + right.drop(*keys).columns)
    )


def _with_salt(
    df: DataFrame, key_types: KeyTypes, hot: DataFrame, is_left: bool
) -> DataFrame:
    """Add the salt column to one side of a join.

    A hot key's rows get one salt each on its larger side and are replicated per salt on the other. Other keys get 0.
    """
    # The salt depends on a row's content and partition, never on its position, so a retried task
    # assigns the same salts. The partition id spreads duplicate rows across salts.
    hash_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_salt = pmod(xxhash64(spark_partition_id(), *hash_cols), col(_SALTS)).cast("int")
    is_larger_side = col(_SPREADS_LEFT) == is_left
    salted = df.join(hot, _key_hash(key_types) == col(_HASH), "left")
    salted = salted.withColumn(_SALT, when(is_larger_side, row_salt).otherwise(0))
    salts = sequence(
        _SALT, when(~is_larger_side, col(_SALTS) - 1).otherwise(col(_SALT))
    )
    return salted.withColumn(_SALT, explode(salts)).drop(*hot.columns)
