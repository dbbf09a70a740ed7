"""Tests for reading and writing CSV files on disk. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import csv
import gzip
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import assert_true, col, struct

from martkit.plans import loads
from martkit.plans.quality import realign_books, realign_ratings
from martkit.queries.quality import realign_shifted_rows
from martkit.sinks.csv_folder import (
    append_csv,
    create_csv,
    overwrite_csv,
    read_csv_folder,
)
from martkit.sinks.swapped_folder import SwappableFolder
from martkit.sources import delivery, layouts
from martkit.sources.feeds import ORDERS, RATINGS
from martkit.sources.tables import read_books, read_ratings
from martkit.workspace import create_small_df
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_tables import TEXTS

ORDER_HEADER = ",".join(field.header for field in ORDERS.fields)
BOOK = (
    "Tides",
    "A plain story",
    "['A B']",
    "http://a.example/i",
    "http://a.example/p",
    "Quay Press",
    "1996",
    "http://a.example/n",
    "['Fiction']",
    "3.0",
)


def write_csv(path: Path, feed, rows) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [[field.header for field in feed.fields], *rows]
        )
    return str(path)


def numbered_lines(spark, files: dict[str, list[str]]):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )


def test_infers_schema_per_file_and_widens_types_on_union(spark):
    files = {
        "jan": [
            "id,quantity,code,unused",
            "1,2,007,",
            "id,quantity,code,unused",
            '2,"broken',
        ],
        "feb": ["id,price,code", "3000000000,2.5,x7", ""],
    }
    union_df = delivery.union_inferred(
        numbered_lines(spark, files), ["a", "b", "c", "d"]
    )
    assert [dtype for _, dtype in union_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert_rows(
        union_df, [(1, 2.0, "7", None, "jan"), (3000000000, 2.5, "x7", None, "feb")]
    )


def test_resolves_columns_by_name_and_reports_schema_drift(spark):
    files = {
        "drifted": ['Clerk, PRICE EACH ,"Qty",order_id,Quantity', "Ann,9.5,2,1,77"],
        "bare": ["2,Product,3,1.5,d,a", "3,TV"],
    }
    args = numbered_lines(spark, files), ORDERS, layouts.ORDER_ALIASES
    orders_df = layouts.read_by_layout(*args).select(
        "order_id", "product", "quantity_ordered", "price_each"
    )
    assert_rows(
        orders_df, [(1, None, 2, 9.5), (2, "Product", 3, 1.5), (3, "TV", None, None)]
    )
    expected_drift = (
        "drifted",
        True,
        ["product", "order_date", "purchase_address"],
        ["Clerk", "Quantity"],
        True,
    )
    assert_rows(
        layouts.detect_layout_drift(*args),
        [expected_drift, ("bare", False, None, None, None)],
    )


def test_resolves_swapped_columns_by_header(spark):
    files = {
        "usual": [ORDER_HEADER, "1,TV,2,9.5,d,a"],
        "swapped": [
            "order id,product,price each,quantity ordered,order date,purchase address",
            "1,TV,9.5,2,d,a",
        ],
        "unknown": ["x,y", "1,TV,2,9.5,d,a"],
    }
    expected = [(1, "TV", 2, 9.5, "d", "a", name, name == "swapped") for name in files]
    assert_rows(delivery.read_by_header(numbered_lines(spark, files), ORDERS), expected)


def test_realign_ratings_repairs_only_shifted_rows(spark):
    shifted = (
        "Tides",
        "3",
        "U1",
        '"Al ""Ace""',
        ' Jr."',
        "7/10",
        "4.0",
        "1305849600",
        "Fine",
    )
    dirty = ("Tides", "3", "U1", "Al", 'seven"', "five", "-1", None, "text")
    repaired = (
        "Tides",
        "3",
        "U1",
        '"Al ""Ace"", Jr."',
        "7/10",
        "4.0",
        "1305849600",
        "Fine",
        None,
        1,
    )
    assert_rows(
        realign_ratings(create_small_df(spark, [shifted, dirty], RATINGS.schema)),
        [repaired, (*dirty, 0)],
    )


def test_realignment_preserves_row_count_and_restores_author_lists(spark, sample_dir):
    result_df = realign_shifted_rows(spark, sample_dir)
    books_df = read_books(spark, sample_dir)
    assert (
        result_df.count() == books_df.count() + read_ratings(spark, sample_dir).count()
    )
    realigned_df = result_df.filter("table_name = 'books'")
    unchanged_df = realigned_df.filter("shifted_by = 0").select(books_df.columns)
    assert unchanged_df.exceptAll(books_df).isEmpty()
    shifted_df = realigned_df.filter("shifted_by > 0")
    assert 0.03 < shifted_df.count() / books_df.count() < 0.05
    assert shifted_df.filter("authors LIKE '[%]'").count() > 0.8 * shifted_df.count()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(6)
    texts = TEXTS + [
        "".join(rng.choices('\0\r\n\ufeff#\\", \ta', k=4)) for _ in range(500)
    ]
    rows = [
        (i, text, None if text is None else [text, "", None])
        for i, text in enumerate(texts)
    ]
    df = create_small_df(spark, rows, "id int, text string, items array<string>")
    output_dir = str(tmp_path / "out")
    create_csv(create_small_df(spark, [("stale",)], "other string"), output_dir)
    for _ in range(2):
        overwrite_csv(df, output_dir)
        assert_rows(read_csv_folder(spark, output_dir, df.schema), rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        create_csv(df, output_dir)


@pytest.fixture
def export(spark, tmp_path) -> str:
    """Write IDs 0 to 2 as CSV and return the output directory."""
    output_dir = str(tmp_path / "daily export")
    overwrite_csv(spark.range(3), output_dir)
    return output_dir


def read_exported_ids(spark, export_dir: str) -> list[int]:
    return sorted(
        row.id
        for row in read_csv_folder(spark, export_dir, spark.range(0).schema).collect()
    )


def test_failed_overwrite_preserves_export_and_leaves_no_partial_files(
    spark, export, tmp_path
):
    files_before = {path for path in tmp_path.rglob("*") if path.is_file()}
    with pytest.raises(PySparkException):
        overwrite_csv(
            spark.range(0, 90, numPartitions=1).filter(
                assert_true(col("id") < 80).isNull()
            ),
            export,
        )
    assert read_exported_ids(spark, export) == [0, 1, 2]
    assert {path for path in tmp_path.rglob("*") if path.is_file()} == files_before


def test_export_supports_self_overwrite_and_rollback(spark, export):
    folder = SwappableFolder(spark, export)
    for _ in range(2):
        overwrite_csv(
            read_csv_folder(spark, export, spark.range(0).schema).selectExpr(
                "id + 10 AS id"
            ),
            export,
        )
    assert read_exported_ids(spark, export) == [20, 21, 22]
    assert [
        read_exported_ids(spark, version)[0] for version in folder.replaced_versions()
    ] == [0, 10]
    for expected_first_id in (10, 0):
        folder.roll_back()
        assert read_exported_ids(spark, export)[0] == expected_first_id
    with pytest.raises(FileNotFoundError):
        folder.roll_back()


@pytest.mark.parametrize(
    "stop", [OSError, KeyboardInterrupt], ids=["refused", "killed"]
)
def test_failure_between_renames_causes_no_data_loss(spark, export, monkeypatch, stop):
    original_rename = SwappableFolder._rename

    def fail_on_staged_rename(folder, source, destination):
        if source.getName().startswith("staged"):
            raise stop
        original_rename(folder, source, destination)

    with monkeypatch.context() as patch, pytest.raises(stop):
        patch.setattr(SwappableFolder, "_rename", fail_on_staged_rename)
        overwrite_csv(spark.range(5), export)
    assert read_exported_ids(spark, export) == [0, 1, 2] and Path(export).exists() == (
        stop is OSError
    )
    overwrite_csv(spark.range(1), export)
    assert read_exported_ids(spark, export) == [0]


def test_book_export_includes_category_arrays(spark, odd_dir, tmp_path):
    sql = "SELECT book_id, title, description, string_split(categories, ', ') AS category_items FROM books"
    assert_matches_sql(
        loads.export_books(read_books(spark, odd_dir), str(tmp_path)), sql, odd_dir
    )


def test_vectors_and_structs_round_trip_through_csv(spark, tmp_path):
    df = spark.createDataFrame([(1, Vectors.sparse(3, {1: 0.5}))], ["id", "features"])
    df = df.withColumn("pair", struct("id"))
    append_csv(df, str(tmp_path))
    (row,) = read_csv_folder(spark, str(tmp_path), df.schema).collect()
    assert (list(row.features), row.pair.id) == ([0.0, 0.5, 0.0], 1)


def test_appended_reports_are_sorted_and_preserve_existing_files(spark, tmp_path):
    ratings = [("a", "1.99"), ("b", "5"), ("a", "2"), ("c", "free")]
    ratings = create_small_df(spark, ratings, "title string, price string")
    loads.append_title_reports(ratings, str(tmp_path), single_file=True)
    contents = {path: path.read_text() for path in tmp_path.glob("*.csv")}
    assert sorted(contents.values()) == [
        "Title,Total_Price\nb,5\na,3\nc,\n",
        "Title,Total_Quantity\na,2\nb,1\nc,0\n",
    ]
    loads.append_title_reports(ratings, str(tmp_path), single_file=True)
    assert len(list(tmp_path.glob("*.csv"))) == 4
    assert all(path.read_text() == text for path, text in contents.items())
