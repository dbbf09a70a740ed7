"""Text feature extraction and text-based label imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.ml import vectors
from martkit.operators.numbering import index_labels
from martkit.plans import category_rules, imputation
from martkit.sinks.csv_folder import overwrite_csv_and_read
from martkit.sinks.stores import TableStore, create_scratch_store
from martkit.sources.tables import (
    repartition_if_small,
    read_books,
    read_liquor,
    read_ratings,
)
from martkit.workspace import new_folder


def _read_repartitioned_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_books(spark, data_dir))


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each book description and tokenize it on whitespace."""
    return vectors.tokenize(read_books(spark, data_dir), "description").select(
        "book_id", "tokens", "token_count"
    )


def index_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each book's categories as a numeric label, indexed by descending frequency."""
    return index_labels(
        read_books(spark, data_dir).select("book_id", "categories"), "categories"
    )


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100-dimensional embeddings for words that occur at least five times in the descriptions."""
    return vectors.context_vectors(
        vectors.tokenize(_read_repartitioned_books(spark, data_dir), "description")
    )


def embed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each book description as the mean of its word vectors."""
    return imputation.embed_descriptions(_read_repartitioned_books(spark, data_dir))


def embed_word2vec(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Fit skip-gram word and context vectors on all descriptions and store them with each book's mean vector."""
    return imputation.store_word2vec_features(
        _read_repartitioned_books(spark, data_dir), store or create_scratch_store(spark)
    )


def impute_categories_word2vec(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Impute missing categories with logistic regression on skip-gram features, including all rare classes."""
    return imputation.impute_categories_by_word2vec(
        _read_repartitioned_books(spark, data_dir), store or create_scratch_store(spark)
    )


def similar_description_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each description word by skip-gram embedding."""
    return imputation.similar_description_words(
        _read_repartitioned_books(spark, data_dir)
    )


def category_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules that map description keywords to their majority category, ranked by descending confidence."""
    return category_rules.learn_rules(
        _read_repartitioned_books(spark, data_dir), "description", "categories"
    )


def categorize_books_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each book by the first keyword rule its description matches, and include the matched keyword."""
    return category_rules.categorize_books(_read_repartitioned_books(spark, data_dir))


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's five nearest neighbors by description embedding and the category they predict."""
    return imputation.similar_books(_read_repartitioned_books(spark, data_dir))


def train_category_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a category classifier, then score training and held-out books with the reloaded model."""
    return imputation.train_and_score_categories(
        _read_repartitioned_books(spark, data_dir),
        model_path or new_folder(spark, "model"),
    )


def classify_description_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for training and held-out books with logistic regression on description embeddings."""
    return imputation.classify_embedded_books(
        _read_repartitioned_books(spark, data_dir)
    )


def evaluate_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category precision and recall with five-fold cross-validation."""
    return imputation.cross_validate_categories(
        _read_repartitioned_books(spark, data_dir)
    )


def impute_book_categories(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute missing book categories and overwrite a CSV folder with the result."""
    imputed_df = imputation.impute_book_categories(
        _read_repartitioned_books(spark, data_dir)
    )
    return overwrite_csv_and_read(imputed_df, folder or new_folder(spark, "categories"))


def impute_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid review scores from the review text."""
    return imputation.impute_review_scores(
        repartition_if_small(read_ratings(spark, data_dir))
    )


def impute_liquor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the item name for liquor items that have no category on any row."""
    return imputation.impute_liquor_categories(read_liquor(spark, data_dir))
