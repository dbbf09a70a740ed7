"""Build a prefix trie over conversation turns to measure the savings from prefix sharing or caching.

The trie is built with a van Emde Boas decomposition. Sequences are split at half their height, and the prefix at each
cut point is identified by its hash. The upper halves form a trie and the lower halves form a forest rooted at those
hashes. Both are split recursively in the same table until every segment is a single edge. The totals of each lower
forest are then added to the nodes on the path to its cut point. These updates are independent, so the number of
shuffles does not scale with the depth.

Texts are hashed at scan time. Prefix hashes are SHA-256 truncated to 128 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from martkit.llm import corpus
from martkit.operators.joins import lookup
from martkit.operators.numbering import with_row_index
from martkit.workspace import materialize, materialize_with_metrics

BLOCK_TURNS = 1024

_HASH_BYTES = 16
_ROOT_HASH = bytes(_HASH_BYTES)
_ID_RUN_BITS = 14
_DIGESTS_PER_BATCH = 10_000


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Return one row per distinct conversation prefix, given rows of `conv_id`, `turn`, `role` and `text`.

    A node's members are the conversations that start with its prefix. The output columns are:

    - `conv_id`, `depth`: the smallest member id and the prefix length, which together identify the node.
    - `parent_conv_id`: the parent's `conv_id`, or null for the root (depth 0).
    - `n_convs`, `n_children`: the number of members and child nodes.
    - `n_leaves`, `saved_tokens`: the leaf count and the words saved by sharing, over the node and its descendants.
    - `n_ends`, `ends_sha256`: the number of members that end at the node, and the digest of their comma-separated ids
      in ascending order.

    Conversations that appear only in the `conv_id` column of `conv_ids` have no turns and end at the root. A null turn
    sorts first, and a null role or text is treated as empty. Duplicate rows count as separate turns, and ties on turn
    number are broken by the hash of role and text. Rows with a null id and extra columns are ignored. The result is
    empty if there are no conversations. Regardless of conversation length, no intermediate row holds more than
    `block_turns` turns, which must be a power of two.
    """
    if block_turns.bit_count() != 1:
        raise ValueError(f"block_turns must be a power of two, not {block_turns}")
    hashed_turns = materialize(_hash_turns(turns), "turns")
    lengths, metrics = materialize_with_metrics(
        _count_turns(hashed_turns, conv_ids), "lengths", longest=F.max("length")
    )
    height = 1 << (metrics["longest"] or 0).bit_length()
    edges = _bisect_segments(
        _build_blocks(hashed_turns, height, block_turns), height, block_turns
    )
    steps = materialize(_steps(edges, lengths), "steps")
    nodes = materialize(_aggregate_nodes(steps), "nodes")

    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    # A parent with a single member has the same `conv_id` as its child, so only shared parents need a lookup.
    shared_parents = (
        nodes.filter(col("n_convs") > 1)
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    trie = lookup(nodes.drop("forests"), shared_parents, "parent")
    for stats in (
        child_counts,
        _aggregate_descendant_totals(nodes, steps, height, block_turns),
        _hash_ending_conv_ids(steps),
    ):
        trie = trie.join(stats, "node", "left")
    return trie.fillna(0, ["n_children", "grafted_leaves", "grafted_saved"]).select(
        "conv_id",
        "depth",
        when(col("depth") > 0, coalesce("parent_conv_id", "conv_id")).alias(
            "parent_conv_id"
        ),
        "n_convs",
        "n_children",
        (col("leaves") + col("grafted_leaves")).alias("n_leaves"),
        (col("saved") + col("grafted_saved")).alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
        "n_ends",
    )


def _hash_parts(*parts: Column) -> Column:
    return unhex(
        substring(
            sha2(concat(*(part.cast("binary") for part in parts)), 256),
            1,
            2 * _HASH_BYTES,
        )
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit(""))
    return turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        _hash_parts(
            octet_length(role).cast("string"), lit(":"), role, corpus.text()
        ).alias("symbol"),
        corpus.word_count().alias("words"),
    )


def _count_turns(hashed_turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    turn_counts = hashed_turns.select("conv_id", lit(1).alias("turns"))
    if conv_ids is not None:
        turn_counts = turn_counts.union(
            conv_ids.select(col("conv_id").cast("bigint"), lit(0)).dropna()
        )
    return turn_counts.groupBy("conv_id").agg(F.sum("turns").alias("length"))


def _build_blocks(hashed_turns: DataFrame, height: int, block_turns: int) -> DataFrame:
    """Build the initial segments for the recursion, with at most `block_turns` turns per row.

    Each row holds its turns' `symbols` and `words`, its turn offset (`start`), and the conversation's `length`.
    `root` is the hash of the prefix before the segment, `tip` is the prefix hash at its end (null until a split
    computes it), and `forests` lists the cut points of all lower forests that contain the row.
    """
    if height <= block_turns:
        with_start = hashed_turns.withColumn("start", lit(0).cast("bigint"))
        length = count("*")
    else:
        # Rows that tie on this sort key are identical, so no tiebreaker is needed.
        indexed = with_row_index(
            hashed_turns, [col("conv_id"), col("turn"), col("symbol")], "place"
        )
        conv_ranges = indexed.groupBy("conv_id").agg(
            F.min("place").alias("first"), count("*").alias("length")
        )
        start = (col("place") - col("first")).bitwiseAND(-block_turns)
        with_start = lookup(indexed, conv_ranges, "conv_id").withColumn("start", start)
        length = F.max("length")
    sorted_turns = sort_array(
        collect_list(struct("turn", F.hex("symbol").alias("symbol"), "words"))
    )
    blocks = with_start.groupBy("conv_id", "start").agg(
        sorted_turns.alias("turns"), length.alias("length")
    )
    return blocks.select(
        "conv_id",
        "length",
        "start",
        lit(_ROOT_HASH).alias("root"),
        lit(None).cast("binary").alias("tip"),
        array(_make_cut_point(lit(0), lit(_ROOT_HASH))).alias("forests"),
        unhex(array_join("turns.symbol", "")).alias("symbols"),
        col("turns.words").alias("words"),
    )


def _make_cut_point(depth: Column, prefix_hash: Column) -> Column:
    return struct(depth.cast("bigint").alias("depth"), prefix_hash.alias("cut"))


def _bisect_segments(segments: DataFrame, height: int, block_turns: int) -> DataFrame:
    """Recursively halve segments of at most `height` turns until each is a single edge from `root` to `tip`."""
    if height == 1:
        return segments
    half = height // 2
    split_fn = (
        _split_multi_row_segments if half >= block_turns else _split_single_row_segments
    )
    return _bisect_segments(split_fn(segments, half), half, block_turns)


def _split_single_row_segments(segments: DataFrame, half: int) -> DataFrame:
    """Split each single-row segment into an upper half and, if it extends past the cut point, a lower half."""
    cut = col("cut")
    midpoint = col("start") + half
    half_bytes = half * _HASH_BYTES
    upper_symbols = substring("symbols", 1, half_bytes)
    lower_symbols = substring("symbols", half_bytes + 1, half_bytes)
    fields = {
        "start": (col("start"), midpoint),
        "root": (col("root"), cut),
        "tip": (cut, col("tip")),
        "forests": (
            col("forests"),
            array_append("forests", _make_cut_point(midpoint, cut)),
        ),
        "symbols": (upper_symbols, lower_symbols),
        "words": (F.slice("words", 1, half), F.slice("words", half + 1, half)),
    }
    with_cut = segments.withColumn(
        "cut", when(size("words") >= half, _hash_parts(col("root"), upper_symbols))
    )
    is_upper_flags = when(size("words") > half, lit([True, False])).otherwise(
        lit([True])
    )
    columns = (
        when(col("is_upper"), upper).otherwise(lower).alias(name)
        for name, (upper, lower) in fields.items()
    )
    return with_cut.withColumn("is_upper", explode(is_upper_flags)).select(
        "conv_id", "length", *columns
    )


def _split_multi_row_segments(blocks: DataFrame, half: int) -> DataFrame:
    """Split multi-row segments without collecting their rows; only a hash of each upper half is aggregated."""
    blocks = blocks.withColumn("middle", col("start").bitwiseAND(-2 * half) + half)
    is_lower = col("start") >= col("middle")
    cut = col("cut")
    block_hash = _hash_parts(col("start").cast("string"), col("symbols"))
    xor_hashes = (bit_xor(xxhash64(substring(block_hash, pos, 8))) for pos in (1, 9))
    upper_halves = blocks.filter(~is_lower).groupBy("conv_id", "middle")
    cuts = upper_halves.agg(
        _hash_parts(F.min("root"), concat_ws(":", *xor_hashes)).alias("cut")
    )
    updates = {
        "root": when(is_lower, cut),
        "tip": when(col("start") + size("words") == col("middle"), cut),
        "forests": when(
            is_lower, array_append("forests", _make_cut_point(col("middle"), cut))
        ),
    }
    halves = lookup(blocks, cuts, ["conv_id", "middle"])
    halves = halves.withColumns(
        {name: update.otherwise(col(name)) for name, update in updates.items()}
    )
    return materialize(halves.drop("middle", "cut"), "halves")


def _steps(edges: DataFrame, lengths: DataFrame) -> DataFrame:
    """Return the `node` that each conversation visits at each `depth`, including the root."""
    turns = edges.select(
        "conv_id",
        "length",
        (col("start") + 1).alias("depth"),
        col("tip").alias("node"),
        col("root").alias("parent"),
        col("words")[0].alias("words"),
        "forests",
    )
    roots = lengths.withColumns(
        {"depth": lit(0), "node": lit(_ROOT_HASH), "words": lit(0)}
    )
    steps = turns.unionByName(roots, allowMissingColumns=True)
    return steps.withColumn("is_end", col("depth") == col("length")).drop("length")


def _aggregate_nodes(steps: DataFrame) -> DataFrame:
    """Aggregate steps into one row per node. `leaves` and `saved` are the node's own share of the subtree totals."""
    n_convs = count("*")
    n_ends = count_if("is_end")
    return steps.groupBy("node", "parent", "depth", "words", "forests").agg(
        F.min("conv_id").alias("conv_id"),
        n_convs.alias("n_convs"),
        n_ends.alias("n_ends"),
        (n_ends == n_convs).cast("bigint").alias("leaves"),
        ((n_convs - 1) * col("words")).alias("saved"),
    )


def _aggregate_descendant_totals(
    nodes: DataFrame, steps: DataFrame, height: int, block_turns: int
) -> DataFrame:
    """Sum `leaves` and `saved` over each node's proper descendants, using the totals of the lower forests below it.

    Exactly one cut point separates a node from each descendant. The height of a cut point's upper trie is the lowest
    set bit of its depth, and any conversation in the lower forest gives the path through that upper trie.
    """
    totals = F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    forests = nodes.select("conv_id", "leaves", "saved", inline("forests"))
    forests = forests.groupBy("depth", "cut").agg(
        F.min("conv_id").alias("conv_id"), *totals
    )
    depth, path_len = col("depth"), col("reach")
    paths = forests.withColumn(
        "reach", greatest(depth.bitwiseAND(-depth), lit(1))
    ).drop("cut")
    if height > block_turns:
        chunks = paths.withColumn(
            "depth", explode(sequence(depth, depth - path_len + 1, lit(-block_turns)))
        )
        paths = chunks.groupBy(
            "conv_id", "depth", least(path_len, lit(block_turns)).alias("reach")
        ).agg(*totals)
    on_path = paths.withColumn("depth", explode(sequence(depth - path_len + 1, depth)))
    by_node = (
        on_path.join(steps.select("conv_id", "depth", "node"), ["conv_id", "depth"])
        .groupBy("node")
        .agg(*totals)
    )
    return by_node.toDF("node", "grafted_leaves", "grafted_saved")


def _hash_ending_conv_ids(steps: DataFrame) -> DataFrame:
    """Compute `ends_sha256` per `node`: sort and serialize bounded id runs in parallel, then hash them as a stream."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in batches
            for run in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            (node, _streaming_sha256(map(itemgetter(1), group)))
            for node, group in groupby(runs, itemgetter(0))
        )
        for chunk in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["node", "ends_sha256"]
            )

    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    runs = steps.filter("is_end").groupBy(
        "node", shiftright("conv_id", _ID_RUN_BITS).alias("run")
    )
    sorted_runs = (
        runs.agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "run")
    )
    return sorted_runs.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def _streaming_sha256(runs: Iterator[bytes]) -> str:
    hasher = hashlib.sha256(next(runs))
    for run in runs:
        hasher.update(b"," + run)
    return hasher.hexdigest()
