"""Test keyword rule tables against a linear scan of the rules. All rules and products are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from martkit import workspace
from martkit.operators.enrich import (
    CATEGORY_NAMES,
    PRODUCT_RULES,
    categorize_keywords,
    categorize_mapping,
)
from martkit.operators.keyword_rules import with_first_matching_rule
from martkit.sources.tables import read_orders
from martkit.workspace import create_small_df
from tests.compare import assert_rows, get_physical_plan, collect_rows

RULES_SCHEMA = "priority int, keyword string, category string"


def random_text(rng: random.Random, min_length: int, max_length: int) -> str:
    return "".join(rng.choices("abAB .*\\\n😀é", k=rng.randint(min_length, max_length)))


def test_first_matching_rule_applies_and_plan_size_is_independent_of_rule_count(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(0)
    write = workspace._write_and_scan
    plans = []
    monkeypatch.setattr(
        workspace,
        "_write_and_scan",
        lambda df, *args: plans.append(get_physical_plan(df)) or write(df, *args),
    )
    all_rules = [(random_text(rng, 4, 24), f"category {i}") for i in range(10_000)]
    texts = [
        random_text(rng, 0, 9) + rng.choice(all_rules)[0][rng.randrange(2) :]
        for _ in range(600)
    ]
    texts += [None, "", *[texts[0]] * 300, random_text(rng, 50_000, 50_000)]
    plan_sizes = []
    for rules in (all_rules[:100], all_rules):
        plans.clear()
        result = categorize_keywords(
            create_small_df(spark, zip(texts), "text string"), "text", rules
        )
        expected = {
            text: next(
                (category for keyword, category in rules if keyword in (text or "")),
                "Others",
            )
            for text in set(texts)
        }
        assert_rows(result, [(text, expected[text]) for text in texts])
        plans.append(get_physical_plan(result))
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))
        plan_sizes.append(len("".join(plans)))
    assert len(set(expected.values())) > 300 and plan_sizes[1] < 1.1 * plan_sizes[0]


def test_handles_edge_case_rules_priority_ties_and_column_name_collisions(spark):
    rules = [
        (1, "TV", "b"),
        (1, "TV", "a"),
        (1, "Smart", "c"),
        (None, "x", "d"),
        (0, None, "e"),
        (9, "", "any"),
    ]
    rules += [(5, "😀", "smile"), (7, "TV", "late"), (-3, "long keyword " * 3, "long")]
    expected = {
        "TV": "a",
        "Smart TV": "c",
        "tv x": "any",
        "": "any",
        None: None,
        "a😀": "smile",
    }
    expected |= {"long keyword " * 3: "long", "long keyword " * 2: "any"}
    df = create_small_df(spark, zip(expected), "`a.b` string").withColumns(
        {"text": lit(1), "rule": lit(2)}
    )
    matched_df = with_first_matching_rule(
        df, "a.b", create_small_df(spark, rules, RULES_SCHEMA)
    )
    assert matched_df.columns == ["a.b", "text", "rule"]
    assert_rows(matched_df.select("`a.b`", "rule.category"), expected.items())


def test_table_based_categorization_matches_inline_categorization(spark, odd_dir):
    orders = read_orders(spark, odd_dir).select("order_id", "product")
    rules_df = create_small_df(
        spark,
        [(priority, *rule) for priority, rule in enumerate(PRODUCT_RULES)],
        RULES_SCHEMA,
    )
    assert_rows(
        categorize_keywords(orders, "product", rules_df),
        collect_rows(categorize_keywords(orders, "product")),
    )
    large_mapping = CATEGORY_NAMES | {str(i): f"absent {i}" for i in range(11, 500)}
    joined_df = categorize_mapping(orders, "product", large_mapping)
    inline_df = categorize_mapping(orders, "product")
    assert joined_df.dtypes == inline_df.dtypes
    assert_rows(joined_df, collect_rows(inline_df))
