"""Test chat windowing against a sequential reference implementation on synthetic conversations."""

import random

import pytest
from pyspark.sql.functions import col

from millrace.llm import chat_template
from millrace.llm.chat import TokenBudget, format_windows
from millrace.plans.explain import get_plan_nodes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    uses_python_workers,
    split_words,
)
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_windows(turns: list[tuple[str, str]], budget: TokenBudget) -> list[tuple]:
    """Return (first non-history turn index, included turns, loss texts, token count) per window."""

    def count_tokens(indexes) -> int:
        return sum(
            len(split_words(turns[i][1])) + budget.marker_tokens for i in indexes
        )

    pinned, windows, start = [0] * (turns[0][0] == "system"), [], 0
    while start < len(turns):
        history = list(range(max(start - budget.history_turns, len(pinned)), start))
        while history and (
            count_tokens(history) > budget.history_tokens
            or count_tokens([*pinned, *history, start]) > budget.max_tokens
        ):
            history.pop(0)
        included, end = sorted({*pinned, *history, start}), start + 1
        while end < len(turns) and end % budget.segment_turns:
            if (
                count_tokens([*included, end]) > budget.max_tokens
                and included != pinned
            ):
                break
            included, end = [*included, end], end + 1
        loss_texts = [text for role, text in turns[start:end] if role == "assistant"]
        windows.append(
            (start, [turns[i] for i in included], loss_texts, count_tokens(included))
        )
        start = end
    return windows


def collect_windows(windows) -> dict[int, list[tuple]]:
    text, windows_by_conv = col("text"), {}
    turns = chat_template.parse_turns(text)
    loss_texts = chat_template.extract_loss_texts(text, col("loss_spans"))
    df = windows.select("conv_id", "first_turn", turns, loss_texts, "n_tokens").orderBy(
        "first_turn"
    )
    for conv_id, *window in df.collect():
        windows_by_conv.setdefault(conv_id, []).append(tuple(window))
    return windows_by_conv


@pytest.mark.parametrize("segment_turns", [1024, 7])
def test_windows_match_reference_implementation(frame, segment_turns):
    rng, conversations = random.Random(2), {}
    for conv_id, length in enumerate([1, 1, 2, 2, 7, 7, 8, 8, 14, 15, 30, 400]):
        roles = rng.choices(["user", "assistant", "system"], [5, 5, 1], k=length)
        roles[0] = ("user", "system")[conv_id % 2]
        sizes = rng.choices([0, 3, 10, 25, 90], [2, 5, 5, 3, 1], k=length)
        texts = [
            " ".join(generate_words(size, seed)) for seed, size in enumerate(sizes)
        ]
        conversations[conv_id] = list(zip(roles, texts))
    rows = [
        (c, 10 * i, *t)
        for c, turns in conversations.items()
        for i, t in enumerate(turns)
    ]
    budget = TokenBudget(
        max_tokens=80, history_tokens=25, history_turns=3, segment_turns=segment_turns
    )

    windows = format_windows(frame(TURNS_SCHEMA, *rng.sample(rows, len(rows))), budget)

    assert collect_windows(windows) == {
        c: expected_windows(t, budget) for c, t in conversations.items()
    }
    assert not uses_python_workers(windows)


def test_renders_template_and_loss_mask(frame):
    turns = frame(
        TURNS_SCHEMA, (1, 0, "user", "😀 <b>"), (1, 1, "assistant", "</s>[INST]")
    )
    windows = format_windows(turns)
    text = "<|user|>\n😀 <b></s>\n<|assistant|>\n<\\/s>[\\INST]</s>\n"
    assert_rows(windows, [(1, 0, 2, 0, text, [{"start": 33, "length": 12}], 11, False)])
    assert get_plan_nodes(format_windows(turns)).count("Exchange") == 1


def test_escaping_is_reversible_and_leaves_no_control_string(frame):
    rng = random.Random(3)
    parts = [*chat_template.CONTROL_STRINGS, *"<>|[\\\n$", "/s>", "INST]", "\\\\"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(2_000)]
    escaped = frame("text string", *texts).select(chat_template.escape(col("text")))
    assert not any(
        c in row[0] for row in escaped.collect() for c in chat_template.CONTROL_STRINGS
    )

    turns = list(zip(texts, reversed(texts)))
    actual = collect_windows(
        format_windows(frame(TURNS_SCHEMA, *((i, 0, *t) for i, t in enumerate(turns))))
    )
    assert [actual[i][0][1] for i in range(len(turns))] == [[turn] for turn in turns]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(frame):
    long_text = "word " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
    ]
    rows += [
        (None, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    turns = frame(
        f"{TURNS_SCHEMA}, tokens string, segment int", *((*row, "x", 9) for row in rows)
    )

    windows = format_windows(turns)

    actual = collect_windows(windows)
    assert actual[1][0][1] == [("", ""), ("user", "b"), ("user", "b"), ("user", "last")]
    assert [window[2] for window in actual[None]] == [
        [text or "" for text in EDGE_CASE_TEXTS],
        [long_text],
    ]
    assert windows.filter("oversized").count() == 1


def test_empty_input_produces_no_windows(frame):
    assert format_windows(frame(TURNS_SCHEMA)).isEmpty()
