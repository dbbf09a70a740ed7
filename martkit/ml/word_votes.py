"""Naive Bayes for short texts with any number of labels, with the model stored as two DataFrames.

Joining on a word that nearly all labels share would pair each of its texts with all of those labels. To avoid that,
only rare words generate candidate labels, and common words add their weights to those candidates. A label that matches
only common words is scored only where an upper bound shows that it could still rank first, and then once for all
texts with the same common words and known word count. The result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    when,
)

from martkit.functions.text import column, is_present
from martkit.ml.classifier import words_sql
from martkit.operators.aggregates import most_frequent
from martkit.operators.joins import inner_join, lookup
from martkit.workspace import materialize, materialize_with_metrics

LABELS_PER_RARE_WORD = 64

_SCORE_DIGITS = 9
_ROUNDING_MARGIN = 1e-6


class NaiveBayesWeights(NamedTuple):
    """A trained Naive Bayes model.

    `votes` holds the `weight` of each observed `word` and `label` pair, with the label's `prior` and `unseen`, the
    log probability of a word never seen with it. `words` holds each word's `is_common` flag and `ceiling`, an upper
    bound on its contribution to any label that it does not generate as a candidate.
    """

    votes: DataFrame
    words: DataFrame
    commonest: str | None
    top_prior: float

    def predict(self, texts: DataFrame, name: str) -> DataFrame:
        """Return the most probable label as `prediction` for each distinct non-null text in column `name`.

        Only labels that share a word with the text are considered, and ties go to the first in code point
        order. A text with no known words gets the most frequent label, or null if the model is empty.
        """
        texts = materialize(
            self._describe(
                texts.select(column(name).alias("text")).dropna().distinct()
            ),
            "texts",
        )
        texts = materialize(
            texts.join(self._best_nominees(texts), "text", "left").drop("rare"),
            "nominees",
        )
        is_unresolved = coalesce(
            col("ceiling") + _ROUNDING_MARGIN >= -col("nominee.cost"), lit(True)
        )
        patterns = texts.filter(is_unresolved).select("common", "length").distinct()
        common_weights = inner_join(
            patterns.withColumn("word", explode("common")), self.votes, "word"
        )
        scored = lookup(
            texts,
            _winners(common_weights, ["common", "length"], "outsider"),
            ["common", "length"],
        )
        prediction = coalesce(
            least("nominee", "outsider")["label"], lit(self.commonest).cast("string")
        )
        return scored.select(col("text").alias(name), prediction.alias("prediction"))

    def _describe(self, texts: DataFrame) -> DataFrame:
        """Split the known words of each `text` into `rare` and `common`, and count them as `length`.

        `ceiling` is an upper bound on the score of any label that is not a candidate of the rare words.
        """
        tokens = texts.select(
            "text", explode_outer(expr(words_sql("text"))).alias("word")
        )
        tokens = lookup(tokens, self.words, "word")
        word = col("word")
        is_common = col("is_common")
        return tokens.groupBy("text").agg(
            collect_list(when(~is_common, word)).alias("rare"),
            sort_array(collect_list(when(is_common, word))).alias("common"),
            count(is_common).alias("length"),
            (self.top_prior + F.sum("ceiling")).alias("ceiling"),
        )

    def _best_nominees(self, texts: DataFrame) -> DataFrame:
        """Return the best candidate label as `nominee` for each `text` with a rare word, scored on all its words."""
        rare_weights = inner_join(
            texts.select("text", "length", "common", explode("rare").alias("word")),
            self.votes,
            "word",
        )
        candidates = rare_weights.select("text", "length", "common", "label").distinct()
        common_weights = inner_join(
            candidates.withColumn("word", explode("common")),
            self.votes,
            ["word", "label"],
        )
        return _winners(rare_weights.unionByName(common_weights), ["text"], "nominee")


def train_naive_bayes(
    examples: DataFrame,
    text: str,
    label: str,
    smoothing: float = 0.05,
    rare_labels: int = LABELS_PER_RARE_WORD,
) -> NaiveBayesWeights:
    """Train a model from word counts per label. Null and empty labels are ignored; all other labels are kept.

    A word is common if it occurs with more than `rare_labels` labels. This affects performance, but not predictions.
    """
    labelled = examples.select(
        column(text).alias("text"), column(label).cast("string").alias("label")
    )
    labelled = labelled.filter(is_present(col("label"))).withColumn(
        "words", expr(words_sql("text"))
    )
    tokens = labelled.select(explode("words").alias("word"), "label")
    counts = materialize(tokens.groupBy("word", "label").count(), "counts")
    vocab_size = max(counts.select("word").distinct().count(), 1)
    labels = labelled.groupBy("label").agg(
        log(count("*")).alias("prior"),
        log(smoothing / (F.sum(size("words")) + smoothing * vocab_size)).alias(
            "unseen"
        ),
    )
    max_exprs = {name: coalesce(F.max(name), lit(0.0)) for name in ("prior", "unseen")}
    most_frequent_label = most_frequent(col("label"), col("prior"))
    labels, metrics = materialize_with_metrics(
        labels, "labels", commonest=most_frequent_label, **max_exprs
    )
    weights = counts.select(
        "word", "label", log1p(col("count") / smoothing).alias("weight")
    )
    label_weights = materialize(inner_join(weights, labels, "label"), "votes")
    is_common = count("*") > rare_labels
    upper_bound = greatest(
        when(is_common, F.max(col("weight") + col("unseen"))), lit(metrics["unseen"])
    )
    words = label_weights.groupBy("word").agg(
        is_common.alias("is_common"), upper_bound.alias("ceiling")
    )
    return NaiveBayesWeights(
        label_weights, words, metrics["commonest"], metrics["prior"]
    )


def _winners(votes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Return the top-scoring label per `keys` in column `name`, as a struct of `cost` (negated score) and `label`."""
    score = F.max(col("prior") + col("length") * col("unseen")) + F.sum("weight")
    costs = votes.groupBy(*keys, "label").agg(
        F.round(-score, _SCORE_DIGITS).alias("cost")
    )
    return costs.groupBy(*keys).agg(F.min(struct("cost", "label")).alias(name))
