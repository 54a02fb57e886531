"""Tests for operators that run user-defined Python functions."""

from collections import Counter

import pytest

from millrace.operators import user_code
from millrace.plans.explain import get_scan_details
from tests.support import assert_rows


def test_scalar_and_pandas_udfs_return_same_results(frame):
    scalar_udf = user_code.make_scalar_udf(lambda text: text and text.upper(), "string")
    pandas_udf = user_code.make_pandas_udf(lambda texts: texts.str.upper(), "string")
    upper_df = frame("text string", "é", "", None).select(
        scalar_udf("text"), pandas_udf("text")
    )
    assert_rows(upper_df, [("É", "É"), ("", ""), (None, None)])


def test_tagged_outputs_are_partitioned_by_tag(frame, tmp_path):
    def tag_by_parity(limit):
        return (("odd" if n % 2 else "even", n) for n in range(limit or 0))

    tagged_df = user_code.flat_map_rows(
        frame("id int", 3, 0, None, 25_000), ["id"], ["id"], tag_by_parity, "n int"
    )
    odd_df = user_code.TaggedOutputs.store(tagged_df, f"{tmp_path}/out")["odd"]
    assert "odd" in get_scan_details(odd_df, "PartitionFilters")[0]
    assert_rows(odd_df, [(3, 1), *((25_000, n) for n in range(1, 25_000, 2))])


def test_reducer_and_combiner_can_return_different_types(frame):
    pairs_df = frame("key int, value string", (1, "a"), (2, "b"), (1, "ccc"))
    max_lengths_df = user_code.reduce_by_key(
        pairs_df,
        lambda _, texts: max(map(len, texts)),
        "int",
        lambda _, texts: max(texts, key=len),
    )
    assert_rows(max_lengths_df, [(1, 3), (2, 1)])


@pytest.mark.parametrize(("splits", "combine"), [(1, True), (5, True), (3, False)])
def test_map_reduce_is_independent_of_partitioning_and_combiner(
    frame, monkeypatch, splits, combine
):
    monkeypatch.setattr(user_code, "_COMBINE_AFTER_VALUES", 7)
    lines = [f"hot w{i % 13} hot" for i in range(100)] + ["", " "]

    def sum_counts(_, counts):
        return sum(counts)

    counts_df = user_code.map_reduce(
        frame("line string", *lines).repartition(splits),
        lambda partition: (
            (word, 1) for line in partition for word in line.split() or [None]
        ),
        sum_counts,
        combiner=sum_counts if combine else None,
        key_type="string",
        value_type="bigint",
    )
    assert_rows(counts_df, [*Counter(" ".join(lines).split()).items(), (None, 2)])
