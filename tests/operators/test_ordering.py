"""Tests that slice-based ordering matches Spark window functions and distributes hot keys."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    lag,
    lead,
    least,
    lit,
    md5,
    rank,
    row_number,
)

from millrace.operators import ordering
from millrace.plans.explain import get_physical_plan, get_plan_nodes
from millrace.plans.slices import SortKey, asc, desc, to_sort_columns
from tests.support import assert_rows, largest_partition_share, collect_rows

SCHEMA = "id int, key string, price double"
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "", "é", None]),
        st.sampled_from([None, math.nan, math.inf, 0.0, -1.5, 2.0, 2.0, 2.0]),
    ),
    min_size=60,
    max_size=90,
)
PRICE_ORDERS = st.builds(SortKey, st.just("price"), st.booleans(), st.booleans())


@given(rows=ROWS, by_price=PRICE_ORDERS, slices=st.integers(5, 23))
def test_ranks_match_window_functions(frame, rows, by_price, slices):
    df = frame(SCHEMA, *((i, *row) for i, row in enumerate(rows)))
    window = Window.partitionBy("key").orderBy(by_price.column())
    expected_df = df.select(
        "*",
        row_number().over(window.orderBy(by_price.column(), "id")),
        rank().over(window),
        dense_rank().over(window),
    )
    ranked_df = ordering.with_ranks(df, ["key"], [by_price], [asc("id")], slices)
    assert_rows(ranked_df, collect_rows(expected_df))


@given(rows=ROWS, by_price=PRICE_ORDERS, keys=st.sampled_from([["key"], []]))
def test_row_number_lead_and_lag_match_window_functions(frame, rows, by_price, keys):
    df = frame(SCHEMA, *((i, *row) for i, row in enumerate(rows)))
    order = [by_price, desc("id")]
    window = Window.partitionBy(*keys).orderBy(*to_sort_columns(order))
    for result_df, window_func in [
        (ordering.with_row_number(df, keys, order, "added"), row_number()),
        (ordering.with_next(df, keys, order, {"added": "key"}), lead("key")),
        (ordering.with_previous(df, keys, order, {"added": "id"}), lag("id")),
    ]:
        assert_rows(
            result_df, collect_rows(df.withColumn("added", window_func.over(window)))
        )


@pytest.mark.parametrize("copies", [0, 1, 40])
def test_duplicate_rows_get_consecutive_row_numbers(frame, copies):
    numbered_df = ordering.with_row_number(
        frame("x int", *[7] * copies), [], [asc("x")], "n"
    )
    assert_rows(numbered_df, [(7, n + 1) for n in range(copies)])


def test_hot_key_is_split_across_partitions_and_output_is_sorted(spark):
    df = spark.range(60_000).select("id", least(col("id") % 100, lit(20)).alias("key"))
    numbered_df = ordering.with_row_number(
        df, ["key"], [asc("id")], "n", slice_count=10
    )
    assert largest_partition_share(numbered_df) < 0.15
    rows = collect_rows(numbered_df.select("key", "id", "n"))
    assert rows == sorted(rows)
    assert [n for key, _, n in rows if key == 20] == list(range(1, 48_001))


def test_physical_plan_stays_small_with_thousands_of_slices(spark):
    df = spark.range(50_000).select(md5(col("id").cast("string")).alias("text"))
    numbered_df = ordering.with_row_number(
        df, [], [asc("text")], "n", slice_count=5_000
    )
    assert len(get_physical_plan(numbered_df)) < 100_000


def test_top_k_avoids_full_sort_or_shuffle(spark):
    df = spark.range(5_000).select("id", (col("id") % 2).alias("key"))
    top_df = ordering.top_rows(df, [desc("id")], 2)
    assert "TakeOrderedAndProject" in get_plan_nodes(top_df)
    assert collect_rows(top_df) == [(1, 4999, 1), (2, 4998, 0)]
    plan_nodes = get_plan_nodes(ordering.top_per_key(df, ["key"], [desc("id")], 2))
    assert plan_nodes.count("WindowGroupLimit") == 2


def test_top_per_key_with_large_k(spark):
    df = spark.range(5_000).select("id", (col("id") % 2).alias("key"))
    top_df = ordering.top_per_key(df, ["key"], [asc("id")], 2_000)
    assert_rows(top_df, [(i, i % 2, i // 2 + 1) for i in range(4_000)])
