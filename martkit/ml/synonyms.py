"""Nearest neighbour search over word vectors, for inspecting what a model has learned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martkit.ml.neighbours import nearest_neighbours
from martkit.ml.vectors import VECTOR_SIZE
from martkit.operators.joins import lookup
from martkit.operators.numbering import with_row_index
from martkit.operators.relational import descending_order
from martkit.workspace import materialize


def similar_words(
    vectors: DataFrame, k: int = 5, size: int = VECTOR_SIZE, recall: float = 0.95
) -> DataFrame:
    """Return up to `k` rows per `token`, with `occurrences`, `neighbour_rank`, `similar_token` and cosine `similarity`.

    This approximates MLlib's `findSynonyms` for the whole vocabulary at once, at about the target `recall`.
    `is_mutual` marks words that list each other as neighbours, which distinguishes related pairs from hub words that
    are close to everything. Words with a zero vector are excluded both as queries and as neighbours.
    """
    words = with_row_index(
        vectors.select("token", "occurrences", "vector"),
        descending_order("occurrences", ["token"]),
        "id",
    )
    pairs = materialize(nearest_neighbours(words, k, size, recall), "neighbours")
    reversed_pairs = pairs.select("neighbour", "id", lit(True)).toDF(
        "id", "neighbour", "is_mutual"
    )
    with_tokens = lookup(
        pairs,
        words.select("id", "token").toDF("neighbour", "similar_token"),
        "neighbour",
    )
    joined = (
        with_tokens.join(reversed_pairs, ["id", "neighbour"], "left")
        .join(words.drop("vector"), "id")
        .fillna(False, "is_mutual")
    )
    return joined.select(
        "token",
        "occurrences",
        "neighbour_rank",
        "similar_token",
        "similarity",
        "is_mutual",
    )
