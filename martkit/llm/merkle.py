"""Compute Merkle tree fingerprints of documents using only built-in Spark functions.

Sentence hashes are combined into paragraphs (lines), paragraphs into sections, and sections into a root. Equal roots
mean equal texts; when roots differ, the differing subtrees locate the changes. A section ends at a blank line, before
a `#` heading, or after one paragraph in eight, selected by its hash. Very long sentences are split into leaves in the
same way. This is content-defined chunking, so an edit never shifts boundaries elsewhere in the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from martkit.llm import corpus

# Sentence terminators: ASCII punctuation followed by a space, and Chinese, Japanese, Arabic and Devanagari punctuation.
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?] |[。！？؟।])"
# Longer sentences are split after about one word in sixteen. In scripts without spaces, each character is a word.
_MAX_SENTENCE_BYTES = 400
_WORD_PATTERN = r"(?s)[A-Za-z]{1,16} ?|."
_WORDS_PER_LEAF = 16
_SHORT_HASH_LENGTH = 16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `root`, `fingerprint` and `tree` for each input row, without a shuffle.

    A null text is treated as empty, and texts are never truncated. Identical texts produce identical results.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    trees = docs.select(corpus.doc_id(), build_merkle_tree(corpus.text()).alias("tree"))
    return trees.select(
        "doc_id", "tree.root", fingerprint(col("tree")).alias("fingerprint"), "tree"
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of `root` and `sections`. Each section has a `hash`, a `first` paragraph index and `paragraphs`.

    Each paragraph has a `hash`, a `length` and `sentences`, its truncated leaf hashes. Hashes are SHA-256
    with a different prefix for each tree level.
    """
    paragraphs = transform(split(text, "\n"), _build_paragraph_node)
    sections = _let(paragraphs, _build_sections)
    return _let(
        sections,
        lambda children: struct(
            _hash("D", children["hash"]).alias("root"), children.alias("sections")
        ),
    )


def fingerprint(tree: Column) -> Column:
    """Serialize the tree as its root followed by `|section;paragraph:sentence,sentence;...` with truncated hashes."""

    def format_paragraph(paragraph: Column) -> Column:
        return concat(
            _truncate_hash(paragraph["hash"]),
            lit(":"),
            concat_ws(",", paragraph["sentences"]),
        )

    def format_section(section: Column) -> Column:
        return concat_ws(
            ";",
            _truncate_hash(section["hash"]),
            transform(section["paragraphs"], format_paragraph),
        )

    return concat_ws("|", tree["root"], transform(tree["sections"], format_section))


def likeness(tree: Column, other: Column) -> Column:
    """Return the similarity of two trees: 1 for equal roots, else |intersection| / (|union| + 1) of their leaf sets."""

    def overlap_ratio(leaves: Column, other_leaves: Column) -> Column:
        intersection = array_intersect(leaves, other_leaves)
        union = array_union(leaves, other_leaves)
        return size(intersection) / (size(union) + 1)

    similarity = _let(
        _get_leaves(tree),
        lambda left: _let(_get_leaves(other), lambda right: overlap_ratio(left, right)),
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def locate_edits(tree: Column, base_tree: Column) -> Column:
    """Diff `tree` against `base_tree`, returning ordered edits: `paragraph` (0-based line number), `section` and `kind`.

    Sections are matched by hash and occurrence number. Only unmatched sections are expanded, and their paragraphs
    are matched in the same way. An unmatched paragraph is 'added'. A matched paragraph or section is 'moved' if it
    used to precede the one it now follows. Swap the arguments to find deletions; different roots always produce
    an edit in at least one direction. The time complexity is that of sorting the paragraphs.
    """

    def diff_sections(pairs: Column) -> Column:
        unmatched = _get_unmatched_paragraphs(
            tree, pairs, "own", "other"
        ), _get_unmatched_paragraphs(base_tree, pairs, "other", "own")
        base_pairs = F.filter(pairs, lambda pair: pair["other"].isNotNull())
        return _let(
            F.filter(
                concat(base_pairs, _pair_nodes_by_hash(*unmatched)),
                lambda pair: pair["own"].isNotNull(),
            ),
            _classify_edits,
        )

    return _let(
        _pair_nodes_by_hash(_section_nodes(tree), _section_nodes(base_tree)),
        diff_sections,
    )


def _make_node(
    digest: Column, paragraph_index: Column, section_index: Column
) -> Column:
    return struct(
        paragraph_index.alias("paragraph"),
        section_index.alias("section"),
        digest.alias("hash"),
    )


def _section_nodes(tree: Column) -> Column:
    return transform(
        tree["sections"],
        lambda section, i: _make_node(section["hash"], section["first"], i),
    )


def _get_unmatched_paragraphs(
    tree: Column, pairs: Column, side: str, other_side: str
) -> Column:
    """Return the paragraph nodes of the unmatched sections on the given `side` of `pairs`."""

    def get_paragraph_nodes(section: Column) -> Column:
        hashes = tree["sections"][section["section"]]["paragraphs"]["hash"]
        return transform(
            hashes,
            lambda digest, i: _make_node(
                digest, section["paragraph"] + i, section["section"]
            ),
        )

    return flatten(
        transform(
            F.filter(pairs, lambda pair: pair[other_side].isNull())[side],
            get_paragraph_nodes,
        )
    )


def _pair_nodes_by_hash(nodes: Column, other_nodes: Column) -> Column:
    """Match nodes by hash and occurrence number into (`own`, `other`) pairs, with null where a side has no match."""

    def tag_side(side_nodes: Column, is_own: bool) -> Column:
        tag = lit(is_own).alias("is_own")
        return transform(
            side_nodes,
            lambda node: struct(node["hash"].alias("hash"), tag, node.alias("node")),
        )

    def zip_sides(hash_group: Column, _: Column) -> Column:
        own = F.filter(hash_group, lambda x: x["is_own"])
        other = F.filter(hash_group, lambda x: ~x["is_own"])
        return zip_with(
            own["node"],
            other["node"],
            lambda a, b: struct(a.alias("own"), b.alias("other")),
        )

    def match_by_hash(sorted_nodes: Column) -> Column:
        return flatten(
            _split_into_runs(
                sorted_nodes, lambda prev, curr: prev["hash"] != curr["hash"], zip_sides
            )
        )

    return _let(
        sort_array(concat(tag_side(nodes, True), tag_side(other_nodes, False))),
        match_by_hash,
    )


def _classify_edits(pairs: Column) -> Column:
    def to_edits(kind: str, edited_pairs: Column) -> Column:
        return transform(
            edited_pairs["own"],
            lambda node: node.dropFields("hash").withField("kind", lit(kind)),
        )

    def find_moved(matched: Column) -> Column:
        return F.filter(
            matched,
            lambda pair, i: pair["other"]["paragraph"]
            < get(matched, i - 1)["other"]["paragraph"],
        )

    moved = _let(
        sort_array(F.filter(pairs, lambda pair: pair["other"].isNotNull())), find_moved
    )
    added = F.filter(pairs, lambda pair: pair["other"].isNull())
    return sort_array(concat(to_edits("added", added), to_edits("moved", moved)))


def _split_into_runs(
    values: Column, is_boundary: Callable[..., Column], map_run: Callable[..., Column]
) -> Column:
    """Split between adjacent values where `is_boundary` is true, and apply `map_run` to each run and its start index."""

    def split_at(starts: Column) -> Column:
        def build_run(start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(values)) - 1
            # `slice` would copy the whole array for every run.
            return _let(
                transform(sequence(start, end), lambda i: values[i]),
                lambda run: map_run(run, start),
            )

        return transform(starts, build_run)

    boundaries = transform(
        values,
        lambda value, i: when((i == 0) | is_boundary(get(values, i - 1), value), i),
    )
    return _let(F.filter(boundaries, lambda i: i.isNotNull()), split_at)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; Spark does no subexpression elimination inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def _hash(level: str, content: Column) -> Column:
    return sha2(concat_ws("", lit(level), content), 256)


def _truncate_hash(digest: Column) -> Column:
    return substring(digest, 1, _SHORT_HASH_LENGTH)


def _leaf_hashes(sentence: Column) -> Column:
    def is_boundary(prev: Column, word: Column) -> Column:
        return crc32(concat(prev, word)) % _WORDS_PER_LEAF == 0

    words = regexp_extract_all(sentence, lit(_WORD_PATTERN), 0)
    chunk_hashes = _let(
        words,
        lambda tokens: _split_into_runs(
            tokens, is_boundary, lambda leaf, _: _hash("L", leaf)
        ),
    )
    return when(octet_length(sentence) > _MAX_SENTENCE_BYTES, chunk_hashes).otherwise(
        array(_hash("L", sentence))
    )


def _build_paragraph_node(line: Column) -> Column:
    leaf_hashes = flatten(
        transform(split(line, _SENTENCE_BOUNDARY_PATTERN), _leaf_hashes)
    )
    return _let(
        leaf_hashes,
        lambda hashes: struct(
            _hash("P", hashes).alias("hash"),
            length(line).alias("length"),
            line.startswith("#").alias("is_heading"),
            transform(hashes, _truncate_hash).alias("sentences"),
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_boundary(prev: Column, paragraph: Column) -> Column:
        return (prev["length"] == 0) | (prev["hash"] < "2") | paragraph["is_heading"]

    def build_section(children: Column, start: Column) -> Column:
        return struct(
            _hash("S", children["hash"]).alias("hash"),
            start.alias("first"),
            children.alias("paragraphs"),
        )

    return _split_into_runs(paragraphs, is_boundary, build_section)


def _get_paragraphs(tree: Column) -> Column:
    return flatten(tree["sections"]["paragraphs"])


def _get_leaves(tree: Column) -> Column:
    return flatten(_get_paragraphs(tree)["sentences"])
