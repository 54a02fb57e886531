"""Test source mixing against hand-computed targets."""

import pytest

from millrace.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import uses_python_workers
from tests.support import assert_rows

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight int"


def test_sources_reach_capped_targets_and_budgets_are_nested(frame):
    sources = ["hot"] * 9_000 + ["small"] * 100 + ["middle"] * 700 + [None] * 2_200
    sizes = frame(
        SIZES_SCHEMA, *((i, source, (5, 15)[i % 2]) for i, source in enumerate(sources))
    )
    weights = frame(
        WEIGHTS_SCHEMA,
        ("hot", 1),
        ("small", 8),
        ("middle", 2),
        (None, 1),
        ("absent", 9),
    )

    mixed = plan_mix(sizes, weights, budgets=(0.01, 1.0, 5.0)).with_copies(sizes)

    # At the full budget, "middle" reaches its cap only after the excess is redistributed.
    expected = {
        "hot": [100, 48_000, 270_000],
        "small": [800, 3_000, 3_000],
        "middle": [200, 21_000, 21_000],
        None: [100, 48_000, 66_000],
    }
    rows = mixed.collect()
    for source, targets in expected.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].targets == pytest.approx(targets)
        for budget_index, target in enumerate(targets):
            copies = [row.copies[budget_index] for row in source_rows]
            assert (
                abs(sum(n * row.size for n, row in zip(copies, source_rows)) - target)
                <= 15 / 2
            )
            assert max(copies) - min(copies) <= 1
    assert all(row.copies == sorted(row.copies) and row.copies[-1] == 3 for row in rows)
    assert not uses_python_workers(mixed)


def test_sampling_handles_edge_case_rows_and_preserves_columns(frame):
    upsampled = [(1, "a", 2, "x"), (1, "a", 2, "x"), (None, "a", None, None)]
    sampled_once = [(2, "b", 10**12, "y")]
    excluded = [(3, "no size", 0, "z"), (4, "no weight", 8, "z")]
    docs = frame(f"{SIZES_SCHEMA}, copies string", *upsampled, *sampled_once, *excluded)
    mix = plan_mix(
        docs,
        frame(WEIGHTS_SCHEMA, ("a", 1), ("b", 1), ("no size", 1), ("no weight", None)),
    )
    assert_rows(mix.take(docs), upsampled * 3 + sampled_once)


def test_sampling_depends_on_seed_but_not_row_order(frame):
    rows = [(i, "a", 1) for i in range(100)]

    def sample_rows(input_rows: list[tuple], seed: int) -> set:
        docs = frame(SIZES_SCHEMA, *input_rows)
        return set(
            plan_mix(docs, frame(WEIGHTS_SCHEMA, ("a", 1)), [0.5], seed=seed)
            .take(docs)
            .collect()
        )

    assert sample_rows(rows[::-1], 0) == sample_rows(rows, 0) != sample_rows(rows, 1)


def test_weights_cycle_by_code_point_with_null_last(frame):
    docs = frame("source string", None, "b", "é", "B", "b", "a10", "a9")
    expected = [
        ("B", 5.0),
        ("a10", 2.0),
        ("a9", 1.0),
        ("b", 5.0),
        ("é", 2.0),
        (None, 1.0),
    ]
    assert_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_empty_input_produces_empty_mix(frame):
    assert (
        plan_mix(frame(SIZES_SCHEMA), assign_cyclic_weights(frame(SIZES_SCHEMA), [1]))
        .take(frame(SIZES_SCHEMA))
        .isEmpty()
    )
