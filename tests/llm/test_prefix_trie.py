"""Tests for the conversation prefix trie against a reference built turn by turn. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import lit

from martkit.llm.corpus import CONVERSATIONS_SCHEMA
from martkit.llm.prefix_trie import build_prefix_trie
from martkit.workspace import create_small_df
from tests.compare import assert_rows


@dataclass
class Node:
    depth: int = 0
    parent: Node | None = None
    words: int = 0
    members: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    children: dict[tuple, Node] = field(default_factory=dict)
    leaves: int = 0
    saved: int = 0


def turn_order(row: tuple) -> tuple:
    role = (row[2] or "").encode()
    text = (row[3] or "").encode()
    return (
        row[1] is not None,
        row[1] or 0,
        hashlib.sha256(b"%d:%b%b" % (len(role), role, text)).digest(),
    )


def brute_force(rows, conv_ids=()) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, _, role, text in sorted(rows, key=turn_order):
        conversations[conv_id].append((role or "", text or ""))
    conversations.pop(None, None)
    nodes = [Node()] if conversations else []
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node.members.append(conv_id)
        for turn in turns:
            if turn not in node.children:
                nodes.append(Node(node.depth + 1, node, len(turn[1].encode().split())))
                node.children[turn] = nodes[-1]
            node = node.children[turn]
            node.members.append(conv_id)
        node.ends.append(conv_id)
    expected = []
    for node in reversed(nodes):
        node.leaves = sum(child.leaves for child in node.children.values()) or 1
        node.saved = (
            sum(child.saved for child in node.children.values())
            + (len(node.members) - 1) * node.words
        )
        position = node.members[0], node.depth, node.parent and node.parent.members[0]
        terminal_summary = hashlib.sha256(
            ",".join(map(str, node.ends)).encode()
        ).hexdigest(), len(node.ends)
        expected.append(
            (
                *position,
                len(node.members),
                len(node.children),
                node.leaves,
                node.saved,
                *terminal_summary,
            )
        )
    return expected


def branching_rows(count: int, max_new_turns: int) -> list[tuple]:
    """Generate turn rows for conversations that each extend a prefix of an earlier conversation."""
    rng, conversations = random.Random(count), [[]]
    turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("yes", "tell me more", "a\tb\nc  d")
    ]
    for _ in range(count):
        parent = rng.choice(conversations[-5:])
        prefix = parent[: rng.randint(len(parent) // 2, len(parent))]
        conversations.append(
            prefix + rng.choices(turns, k=rng.randint(0, max_new_turns))
        )
    ids = rng.sample(range(-(10**5), 10**5), len(conversations))
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, conv in zip(ids, conversations)
        for i, turn in enumerate(conv)
    ]


@pytest.mark.parametrize(
    "block_turns", [1024, 4], ids=["one row each", "cut between rows"]
)
def test_matches_reference_trie(spark, as_if_large, block_turns):
    rows = branching_rows(150, 8)
    assert 16 < max(row[1] for row in rows) / 3 < 32
    trie = build_prefix_trie(
        create_small_df(spark, rows, CONVERSATIONS_SCHEMA), block_turns=block_turns
    )
    assert [dtype for _, dtype in trie.dtypes] == ["bigint"] * 7 + ["string", "bigint"]
    assert_rows(trie, brute_force(rows))


def test_handles_edge_case_rows_column_name_collisions_and_retries(spark, unreliable):
    rows = [
        *[(1, 0, "user", "said twice")] * 2,
        (2, 5, "user", "said twice"),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((3, "xyz"), (4, "zxy"))
            for text in texts
        ),
        (5, None, None, None),
        (5, -9, "user", "after the null turn"),
        (6, 0, "", ""),
        (7, 0, "ab", "c"),
        (8, 0, "a", "bc"),
        *(
            (conv_id, 0, "user", "long 日本語 " * 100_000)
            for conv_id in (9, -(2**63), 2**63 - 1)
        ),
        (None, 0, "user", "of no conversation"),
    ]
    extra_columns = (
        "depth",
        "node",
        "root",
        "start",
        "words",
        "symbol",
        "length",
        "place",
        "a.b",
    )
    turns = create_small_df(spark, rows, CONVERSATIONS_SCHEMA).coalesce(2)
    turns = unreliable(turns).select(
        "*", *(lit("own").alias(name) for name in extra_columns)
    )
    conv_ids_df = create_small_df(
        spark, [(10,), (10,), (100,), (1,), (None,)], "conv_id int"
    )
    assert_rows(build_prefix_trie(turns, conv_ids_df), brute_force(rows, [10, 100]))


def test_handles_long_conversations_and_many_duplicates(spark):
    lengths = {1: 5000, 2: 4096, 3: 1025}
    rows = [
        (conv_id, i, "user", f"step {i % 7}")
        for conv_id, length in lengths.items()
        for i in range(length)
    ]
    rows += [
        (3, 9999, "user", "a new branch"),
        *((13 * i, 0, "user", "hello there") for i in range(1, 5000)),
    ]
    assert_rows(
        build_prefix_trie(create_small_df(spark, rows, CONVERSATIONS_SCHEMA)),
        brute_force(rows),
    )


@pytest.mark.parametrize("conv_ids", [[], [4, 2]])
def test_handles_input_without_turns(spark, conv_ids):
    conv_ids_df = create_small_df(spark, zip(conv_ids), "conv_id bigint")
    assert_rows(
        build_prefix_trie(
            create_small_df(spark, [], CONVERSATIONS_SCHEMA), conv_ids_df
        ),
        brute_force([], conv_ids),
    )
