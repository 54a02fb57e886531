"""Tests that skew-aware joins match a standard join and produce the expected physical plans."""

import pytest
from pyspark.sql.functions import array_repeat, col, least, lit, when

from millrace.operators.joins import (
    colocated_join,
    estimate_hot_keys,
    lookup_join,
    many_to_many_join,
    salted_join,
)
from millrace.operators.layout import write_bucketed
from millrace.plans.explain import get_plan_nodes
from millrace.plans.sizing import measure_size_bytes
from millrace.session import overridden
from tests.support import assert_rows, largest_partition_share, collect_rows


@pytest.fixture(autouse=True)
def as_if_both_sides_were_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with half its rows on key 7, plus null and unmatched keys."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 25 != 0, col("id") % 1_001)
    return spark.range(20_000).select(key.alias("key"), "id")


@pytest.fixture
def dimension(frame):
    rows = [(key, f"name {key}") for key in range(900)] + [
        (7, "again"),
        (None, "no key"),
    ]
    return frame("key bigint, name string", *rows)


def test_estimate_hot_keys_returns_skewed_keys_and_row_fractions(facts):
    [(key, fraction, num_salts)] = collect_rows(estimate_hot_keys(facts, "key"))
    assert (key, fraction, num_salts) == (
        7,
        pytest.approx(0.5, abs=0.05),
        pytest.approx(16, abs=2),
    )
    assert estimate_hot_keys(facts, "id").isEmpty()
    assert estimate_hot_keys(facts.limit(0), "key").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(facts, dimension, how):
    unsalted_df = facts.join(dimension, "key", how)
    salted_df = salted_join(facts, dimension, "key", how)
    assert_rows(salted_df, collect_rows(unsalted_df))
    assert (
        largest_partition_share(salted_df)
        < 0.3
        < 0.6
        < largest_partition_share(unsalted_df)
    )


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark):
    left_df = spark.range(400).select(least("id", lit(200)).alias("key"), "id")
    right_df = spark.range(900).select(
        (col("id") % 3 * 100).alias("key"), col("id").alias("other")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = many_to_many_join(left_df, right_df, "key")
        assert_rows(joined_df, collect_rows(left_df.join(right_df, "key")))
        assert largest_partition_share(joined_df) < 0.25


def test_salted_left_join_distributes_null_keys(spark, dimension):
    facts_df = spark.range(8_000).select(
        when(col("id") < 900, col("id")).alias("key"), "id"
    )
    joined_df = salted_join(facts_df, dimension, "key", "left")
    assert_rows(joined_df, collect_rows(facts_df.join(dimension, "key", "left")))
    assert largest_partition_share(joined_df) < 0.3


def test_lookup_join_broadcasts_dimension_only_within_size_limit(facts, dimension):
    broadcast_df = lookup_join(facts, dimension, "key")
    shuffled_df = lookup_join(
        facts, dimension, "key", broadcast_limit=measure_size_bytes(dimension) - 1
    )
    assert "Exchange" not in get_plan_nodes(broadcast_df)
    assert "SortMergeJoin" in get_plan_nodes(shuffled_df)
    assert_rows(shuffled_df, collect_rows(broadcast_df))


def test_measure_size_bytes_reports_uncompressed_size(spark):
    compressible_df = spark.range(100).select(
        lit("x" * 10_000), array_repeat(lit(0), 1_000)
    )
    assert measure_size_bytes(compressible_df.toDF("text", "numbers")) > 100 * (
        10_000 + 4_000
    )


def test_bucketed_join_avoids_shuffle_even_with_hot_key(facts, dimension, database):
    left_df = write_bucketed(facts, f"{database}.facts", "key", 4)
    right_df = write_bucketed(dimension, f"{database}.names", "key", 4)
    for df in (left_df, left_df.filter("key != 7")):
        joined_df = colocated_join(df, right_df, "key")
        assert "SortMergeJoin" in get_plan_nodes(
            joined_df
        ) and "Exchange" not in get_plan_nodes(joined_df)
        assert_rows(joined_df, collect_rows(df.join(dimension, "key")))
