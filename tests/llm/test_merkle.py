"""Tests for Merkle tree fingerprints, similarity and edit detection against a reference implementation."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict, deque
from itertools import pairwise

from pyspark.sql import Window
from pyspark.sql.functions import col, lead

from martkit.llm import merkle
from martkit.workspace import create_small_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.documents import documents, edge_case_rows, generate_prose

LINES = [generate_prose(seed, 12).replace("\n", " ") for seed in range(60)]


def digest(level: str, parts) -> str:
    return hashlib.sha256((level + "".join(parts)).encode()).hexdigest()


def reference_leaves(line: str) -> list[str]:
    leaves = []
    for sentence in re.split(r"(?<=[.!?] )|(?<=[。！？؟।])", line):
        words = (
            re.findall(r"(?s)[A-Za-z]{1,16} ?|.", sentence)
            if len(sentence.encode()) > 400
            else [sentence]
        )
        leaves.append(words[0])
        for previous, word in pairwise(words):
            if zlib.crc32((previous + word).encode()) % 16 == 0:
                leaves.append("")
            leaves[-1] += word
    return [digest("L", leaf) for leaf in leaves]


def reference_sections(text: str) -> list[tuple[str, dict[int, list[str]]]]:
    """Return each section's hash and its leaf hashes keyed by line number."""
    sections, section_ended = [], True
    for line_number, line in enumerate(text.split("\n")):
        if section_ended or line.startswith("#"):
            sections.append({})
        sections[-1][line_number] = reference_leaves(line)
        section_ended = not line or digest("P", sections[-1][line_number])[0] in "01"
    return [
        (digest("S", (digest("P", leaves) for leaves in lines.values())), lines)
        for lines in sections
    ]


def plain_root(text: str) -> str:
    return digest("D", (section_hash for section_hash, _ in reference_sections(text)))


def reference_fingerprint(text: str) -> str:
    def format_line(leaves: list[str]) -> str:
        return f"{digest('P', leaves)[:16]}:{','.join(leaf[:16] for leaf in leaves)}"

    sections = (
        ";".join([section_hash[:16], *map(format_line, lines.values())])
        for section_hash, lines in reference_sections(text)
    )
    return "|".join([plain_root(text), *sections])


def reference_similarity(text: str, other_text: str) -> float:
    leaves, other_leaves = (
        {leaf for line in doc.split("\n") for leaf in reference_leaves(line)}
        for doc in (text, other_text)
    )
    return (
        1.0
        if text == other_text
        else len(leaves & other_leaves) / (len(leaves | other_leaves) + 1)
    )


def reference_edits(text: str, old_text: str) -> list[tuple]:
    unmatched_sections = defaultdict(deque)
    unmatched_lines = defaultdict(deque)
    matches = {}
    pending_lines = []
    for section_hash, lines in reference_sections(old_text):
        unmatched_sections[section_hash].append(lines)
    for section, (section_hash, lines) in enumerate(reference_sections(text)):
        if unmatched_sections[section_hash]:
            matches[min(lines), section] = min(
                unmatched_sections[section_hash].popleft()
            )
        else:
            pending_lines += [
                (line_number, section, tuple(leaves))
                for line_number, leaves in lines.items()
            ]
    for line_number, leaves in sorted(
        line
        for queue in unmatched_sections.values()
        for old_lines in queue
        for line in old_lines.items()
    ):
        unmatched_lines[tuple(leaves)].append(line_number)
    edits = []
    for line_number, section, leaves in pending_lines:
        if unmatched_lines[leaves]:
            matches[line_number, section] = unmatched_lines[leaves].popleft()
        else:
            edits.append((line_number, section, "added"))
    edits += [
        (*current, "moved")
        for previous, current in pairwise(sorted(matches))
        if matches[current] < matches[previous]
    ]
    return sorted(edits)


def compare_texts(spark, new_lines: list[str], old_lines: list[str]):
    texts = create_small_df(
        spark, [("\n".join(new_lines), "\n".join(old_lines))], "new string, old string"
    )
    trees = texts.select(
        *(merkle.build_merkle_tree(col(name)).alias(name) for name in texts.columns)
    )
    pair = col("new"), col("old")
    return trees.withColumns(
        {"likeness": merkle.likeness(*pair), "edits": merkle.locate_edits(*pair)}
    ).first()


def test_handles_edge_case_rows(odd_docs, no_docs):
    fingerprints = merkle.fingerprint_documents(odd_docs)
    assert_rows(
        fingerprints.select("doc_id", "root"),
        [(doc_id, plain_root(text or "")) for doc_id, text, _ in edge_case_rows()],
    )
    assert fingerprints.select("fingerprint").distinct().count() == len(
        {text or "" for _, text, _ in edge_case_rows()}
    )
    assert merkle.fingerprint_documents(no_docs).count() == 0
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(merkle.fingerprint_documents(no_docs)),
    )


def test_texts_that_differ_only_in_structure_have_different_roots(spark):
    texts = [
        "a. b",
        "a. \nb",
        "a.\nb",
        "a. b\n",
        "\na. b",
        "a. b\n\n",
        "b\na. ",
        "# a\n\nb\n# c",
    ]
    roots = (
        merkle.fingerprint_documents(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.root for row in roots] == list(map(plain_root, texts))
    assert len({row.root for row in roots}) == len(texts)


def test_locates_edits_and_preserves_unchanged_section_hashes(spark):
    result = compare_texts(
        spark,
        [*LINES[:5], "A new line.", *LINES[5:40], LINES[40] + " More.", *LINES[41:]],
        LINES,
    )
    assert [edit.paragraph for edit in result.edits] == [5, 41]
    old_hashes = {section.hash for section in result.old.sections}
    changed = [
        i
        for i, section in enumerate(result.new.sections)
        if section.hash not in old_hashes
    ]
    assert (
        len(old_hashes) > 4
        and len(changed) <= 4
        and {edit.section for edit in result.edits} <= set(changed)
    )


def test_similarity_decreases_with_edited_fraction(spark):
    edited_lines = [line.upper() for line in LINES]
    identical, reordered, half_edited, fully_edited = (
        compare_texts(spark, lines, LINES)
        for lines in (LINES, LINES[::-1], LINES[:30] + edited_lines[30:], edited_lines)
    )
    assert identical.edits == [] and identical.likeness == 1 > reordered.likeness > 0.9
    assert 0.25 < half_edited.likeness < 0.45 and fully_edited.likeness < 0.02


def test_matches_reference_and_finds_edits_for_all_differing_texts(spark):
    rng, lines = random.Random(0), [
        "a",
        "b",
        "c. d",
        "",
        "# e",
        "好。的",
        "no marks " * 60,
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(300)]
    pairs = [
        *pairwise(texts),
        *((text, "\n".join(sorted(text.split("\n")))) for text in texts),
    ]
    pairs += [
        ("b\na\nc", "a\nb\nc"),
        ("a\nb\nb\nc", "a\nb\nc"),
        ("a\nb\na\nc\na", "a\nc\na\nb\na"),
    ]
    df = create_small_df(spark, pairs, "new string, old string")
    df = df.withColumns(
        {f"{name}_tree": merkle.build_merkle_tree(col(name)) for name in df.columns}
    )
    trees = col("new_tree"), col("old_tree")
    results = df.select(
        "new",
        merkle.fingerprint(trees[0]),
        merkle.likeness(*trees),
        merkle.locate_edits(*trees),
    )
    assert_rows(
        [(*row[:3], list(map(tuple, row[3]))) for row in results.collect()],
        [
            (
                new,
                reference_fingerprint(new),
                reference_similarity(new, old),
                reference_edits(new, old),
            )
            for new, old in pairs
        ],
    )
    assert all(
        bool(reference_edits(new, old) + reference_edits(old, new)) == (new != old)
        for new, old in pairs
    )


def test_similarity_stays_high_after_insertion_in_line_without_ascii_punctuation(spark):
    characters = random.Random(0).choices(
        [chr(0x4E00 + offset) for offset in range(900)], k=5000
    )
    for line in (
        "".join(characters),
        "".join(f"{first}{second}。" for first, second in pairwise(characters[:500])),
    ):
        assert (
            0.95
            < compare_texts(spark, [f"{line[:700]}新{line[700:]}"], [line]).likeness
            < 1
        )


def test_locates_edits_in_text_with_many_lines(spark):
    old_lines = [f"line {i}" for i in range(200_000)]
    new_lines = [*old_lines[:100_000], *(line.upper() for line in old_lines[100_000:])]
    trees = merkle.fingerprint_documents(
        documents(
            spark, [(1, "\n".join(new_lines)), (2, "\n".join(old_lines))]
        ).repartition(1)
    )
    pair = trees.withColumn("old", lead("tree").over(Window.orderBy("doc_id"))).where(
        "doc_id = 1"
    )
    (line_numbers,) = pair.select(
        merkle.locate_edits(col("tree"), col("old"))["paragraph"]
    ).first()
    assert line_numbers == list(range(100_000, 200_000))
