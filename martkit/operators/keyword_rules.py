"""Match texts against a keyword rule table of any size, using built-in functions and a fixed-size query plan.

Each rule is indexed by one anchor: the n-gram of its keyword with the lowest document frequency. Texts are joined to
candidate rules on that anchor, then checked for the full keyword. Each distinct text is matched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    when,
)

from martkit.functions.text import column
from martkit.operators.joins import inner_join, lookup
from martkit.workspace import materialize, materialize_with_metrics

# An anchor uses the longest of these lengths that fits its keyword, so a text needs at most six n-gram sizes.
_ANCHOR_LENGTHS = (16, 8, 4, 2, 1, 0)


def with_first_matching_rule(
    df: DataFrame, text_col: str, rules: DataFrame, output_col: str = "rule"
) -> DataFrame:
    """Add the struct `output_col`: the row of `rules` with the smallest `priority` whose `keyword` is in `text_col`.

    Keywords are literal, case-sensitive substrings, and an empty keyword matches every text. The result is null if the
    text is null or no rule matches. Rules with a null priority or keyword are ignored. Priority ties are broken by
    keyword, then by the remaining columns.
    """
    rules, metrics = materialize_with_metrics(
        _deduplicate_rules(rules), "rules", lengths=collect_set("length")
    )
    texts = df.select(column(text_col).alias("text")).dropna().distinct()
    texts = materialize(
        texts.withColumn("text_id", monotonically_increasing_id()), "texts"
    )

    rule_ngrams = rules.select(
        "rule", explode(_char_ngrams(col("rule.keyword"), col("length"))).alias("piece")
    )
    ngram_arrays = (
        _char_ngrams(col("text"), lit(length))
        for length in sorted(metrics["lengths"]) or [0]
    )
    text_ngrams = texts.select("text_id", explode(concat(*ngram_arrays)).alias("piece"))
    hits = materialize(
        lookup(text_ngrams, rule_ngrams.select("piece").distinct(), "piece", "inner"),
        "hits",
    )

    ngram_counts = lookup(rule_ngrams, hits.groupBy("piece").count(), "piece")
    # An n-gram found in no text has a null count, which sorts first and leaves its rule with no candidates.
    anchors = ngram_counts.groupBy("rule").agg(
        F.min(struct("count", "piece"))["piece"].alias("piece")
    )
    candidates = inner_join(hits, materialize(anchors, "anchors"), "piece").join(
        texts, "text_id"
    )
    matches = candidates.filter(col("text").contains(col("rule.keyword")))
    first_matches = (
        matches.groupBy("text_id")
        .agg(F.min("rule").alias("rule"))
        .join(texts, "text_id")
    )
    return lookup(
        df.drop(output_col),
        first_matches.select("text", "rule").toDF(text_col, output_col),
        text_col,
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` for each keyword, with its anchor `length`."""
    rule_struct = struct(
        "priority", "keyword", *map(column, rules.drop("priority", "keyword").columns)
    )
    valid_rules = rules.filter(col("priority").isNotNull() & col("keyword").isNotNull())
    length = coalesce(
        *(when(F.length("keyword") >= length, length) for length in _ANCHOR_LENGTHS)
    )
    return (
        valid_rules.groupBy("keyword")
        .agg(F.min(rule_struct).alias("rule"))
        .select("rule", length.alias("length"))
    )


def _char_ngrams(text: Column, length: Column) -> Column:
    """Return the distinct n-grams of `length` characters. One regex pass is linear, unlike repeated `substring`."""
    return array_distinct(
        regexp_extract_all(text, format_string("(?s)(?=(.{%d})).?", length), 1)
    )
