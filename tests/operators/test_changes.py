"""Tests for change data capture (CDC) operators, using sequential replay as the reference."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.operators import changes
from tests.support import assert_rows, collect_rows

START = datetime(2025, 3, 1)
TABLE_SCHEMA = "key string, a int, b int"
CHANGE_LOG_SCHEMA = f"written_at timestamp_ntz, write_id bigint, op string, set_columns array<string>, {TABLE_SCHEMA}"
VALUES = st.none() | st.integers(0, 2)
WRITES = st.lists(
    st.tuples(
        st.integers(0, 5),
        st.sampled_from(["insert", "update", "delete"]),
        st.lists(st.sampled_from("ab"), unique=True),
        st.sampled_from("pqrstuvw"),
        VALUES,
        VALUES,
    ),
    min_size=25,
    max_size=40,
).map(
    lambda writes: [(START + timedelta(w[0]), i, *w[1:]) for i, w in enumerate(writes)]
)


def make_change_log(frame, writes):
    """Build a change log with the writes out of order and every third write duplicated."""
    return changes.ChangeLog(
        frame(CHANGE_LOG_SCHEMA, *reversed(writes), *writes[::3]), ["key"]
    )


@given(writes=WRITES)
def test_merge_partial_writes_matches_sequential_replay(frame, writes):
    state = {}
    for _, _, op, set_cols, key, a, b in sorted(writes):
        if op == "delete":
            state.pop(key, None)
        else:
            state.setdefault(key, {}).update(
                {c: v for c, v in zip("ab", (a, b)) if c in set_cols}
            )
    merged_df = changes.merge_partial_writes(make_change_log(frame, writes), ["a", "b"])
    assert_rows(
        merged_df, [(key, row.get("a"), row.get("b")) for key, row in state.items()]
    )


@given(writes=WRITES)
def test_change_feed_matches_diff_between_old_and_merged_state(frame, writes):
    before = {"p": (0, 0), "q": (None, None), "z": (1, None)}
    after = dict(before)
    for _, _, op, _, key, a, b in sorted(writes):
        after[key] = None if op == "delete" else (a, b)

    old_df = frame(TABLE_SCHEMA, *((k, *v) for k, v in before.items()))
    log = make_change_log(frame, writes)
    new_df = changes.apply_changes(old_df, log, ["a", "b"]).drop("action")
    assert_rows(new_df, [(key, *values) for key, values in after.items() if values])

    feed = collect_rows(changes.net_changes(old_df, log))
    assert_rows(changes.change_feed(old_df, new_df, ["key"]), feed)
    assert {
        key: None if action == "delete" else (a, b) for key, action, _, _, a, b in feed
    } == {key: values for key, values in after.items() if values != before.get(key)}
