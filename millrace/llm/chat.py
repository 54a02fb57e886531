"""Split conversations into training windows that fit a token budget.

Spans of whole turns are selected using prefix sums of token counts. Every window starts with the
conversation's system turn and repeats some recent history before its new turns. Repeated turns
are context only, so each assistant text contributes to the loss exactly once. Only built-in
functions are used, and the texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from millrace.llm import chat_template, columns
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_row_number
from millrace.plans.barrier import evaluate_once
from millrace.plans.slices import asc, to_sort_columns
from millrace.workspace import materialize

SYSTEM, ASSISTANT = "system", "assistant"
_TURN_ORDER = [asc("turn"), asc("role"), asc("text")]


@dataclass(frozen=True)
class TokenBudget:
    """Token and turn limits for a training window.

    A turn counts as its text's tokens plus ``marker_tokens``. History is repeated only as far as
    it leaves room for the window's first new turn. A new window also begins after every
    ``segment_turns`` turns, so that a very long conversation can be processed in parallel.
    """

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    marker_tokens: int = 4
    segment_turns: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("The repeated history must be shorter than a segment")


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build training windows from ``turns`` (``conv_id``, ``turn``, ``role`` and ``text``).

    ``token_count`` counts the tokens in a row's text, by default its words. Output columns:

    ``conv_id``, ``first_turn``  the conversation, and the 0-based position of the first new turn
    ``n_turns``, ``n_repeated``  the number of new turns, and of context turns before them
    ``text``                     those turns rendered with ``chat_template``
    ``loss_spans``               0-based ``start`` and ``length``, in code points, of each new
                                 assistant text
    ``n_tokens``, ``oversized``  the total token count, and whether it exceeds the budget

    Turns are never split, so a window is oversized if the system turn and one other do not fit.
    Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text is treated
    as empty, duplicate rows are separate turns, rows with a null id form one conversation, and
    other columns are ignored.
    """
    token_count = (
        columns.word_count("text")
        if token_count is None
        else coalesce(token_count, lit(0))
    )
    turns = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (token_count + budget.marker_tokens).cast("bigint").alias("tokens"),
    )
    segments = _aggregate_segments(_assign_segments(turns, budget))
    segments = evaluate_once(segments, "openings", _compute_window_starts(budget))
    spans = transform("openings", lambda start, i: _build_window_span(start, i, budget))
    return _render_windows(segments.select("conv_id", inline(spans)), budget)


def _assign_segments(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign each turn a ``segment`` and copy it as ``context`` to later segments that need it."""
    join_key = columns.null_safe_key("conv_id").alias("key")
    turn_counts = turns.groupBy(join_key).agg(count("*").alias("length"))
    long_conversations = materialize(
        turn_counts.filter(col("length") > budget.segment_turns), "long_conversations"
    )
    defaults = {
        "segment": lit(0).cast("bigint"),
        "context": lit(False),
        "may_lead": lit(True),
    }
    if long_conversations.isEmpty():
        return turns.withColumns(defaults)

    joined = lookup_join(
        turns.select("*", join_key), long_conversations, "key", "left"
    ).drop("key")
    long_conv_turns = materialize(
        joined.filter(isnotnull("length")), "long_conversations"
    )
    long_conv_turns = with_row_number(
        long_conv_turns, ["conv_id"], _TURN_ORDER, "place"
    )
    base_segment, last_segment, lookahead_segment = (
        floor((position - 1) / budget.segment_turns)
        for position in (
            col("place"),
            col("length"),
            col("place") + budget.history_turns,
        )
    )
    is_first = col("place") == 1
    end_segment = when(is_first & (col("role") == SYSTEM), last_segment).otherwise(
        least(lookahead_segment, last_segment)
    )
    segmented = long_conv_turns.withColumn(
        "segment", explode(sequence(base_segment, end_segment))
    )
    segmented = segmented.withColumns(
        {"context": col("segment") > base_segment, "may_lead": is_first}
    )
    return (
        joined.filter(isnull("length"))
        .withColumns(defaults)
        .unionByName(segmented.drop("place"))
    )


def _aggregate_segments(turns: DataFrame) -> DataFrame:
    """Collect each segment's ``turns`` with prefix sums, plus ``pinned`` and ``context`` counts."""
    window_spec = Window.partitionBy("conv_id", "segment").orderBy(
        *to_sort_columns(_TURN_ORDER)
    )
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn = struct(
        "index",
        (col("after") - col("tokens")).alias("before"),
        "after",
        chat_template.header(col("role")).alias("header"),
        chat_template.escape(col("text")).alias("body"),
        (col("role") == ASSISTANT).alias("is_target"),
    )
    has_system_prompt = bool_or(
        (col("index") == 1) & (col("role") == SYSTEM)
    ) & bool_or("may_lead")
    return (
        turns.withColumn("index", row_number().over(window_spec))
        .withColumn("after", F.sum("tokens").over(cumulative_spec))
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            has_system_prompt.cast("int").alias("pinned"),
            count_if("context").cast("int").alias("context"),
        )
    )


def _count_range_tokens(first: Column, last: Column) -> Column:
    """Count the tokens in a segment's turns ``first`` through ``last`` using prefix sums."""
    return get("turns", last)["after"] - get("turns", first)["before"]


def _compute_window_starts(budget: TokenBudget) -> Column:
    """Pack windows greedily and return the start indices of their ``history`` and ``own`` turns."""
    num_pinned = col("pinned")
    available_tokens = budget.max_tokens - num_pinned * col("turns")[0]["after"]

    def start_window(i: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_fits = _count_range_tokens(start, i - 1) <= budget.history_tokens
            return (
                (start >= num_pinned)
                & history_fits
                & (_count_range_tokens(start, i) <= available_tokens)
            )

        earliest = array_min(
            F.filter(sequence(i - budget.history_turns, i), fits_budget)
        )
        history_start = greatest(coalesce(earliest, i), num_pinned)
        return struct(history_start.alias("history"), i.alias("own"))

    def add_turn(starts: Column, i: Column) -> Column:
        current = try_element_at(starts, lit(-1))
        fits = current.isNotNull() & (
            (_count_range_tokens(current["history"], i) <= available_tokens)
            | (i == num_pinned)
        )
        return when(fits, starts).otherwise(concat(starts, array(start_window(i))))

    initial_starts = array().cast("array<struct<history int, own int>>")
    return aggregate(sequence("context", size("turns") - 1), initial_starts, add_turn)


def _build_window_span(window_start: Column, i: Column, budget: TokenBudget) -> Column:
    history_start = window_start["history"]
    first_new_turn = window_start["own"]
    end = coalesce(get("openings", i + 1)["own"], size("turns"))
    system_turns = F.slice("turns", 1, col("pinned"))
    return struct(
        (col("segment") * budget.segment_turns + first_new_turn - col("context")).alias(
            "first_turn"
        ),
        (end - first_new_turn).alias("n_turns"),
        (col("pinned") + first_new_turn - history_start).alias("n_repeated"),
        concat(
            system_turns, F.slice("turns", history_start + 1, end - history_start)
        ).alias("shown"),
    )


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    turn_end = chat_template.TURN_END

    def append_body_span(body_spans: Column, turn: Column) -> Column:
        previous = try_element_at(body_spans, lit(-1))
        turn_start = coalesce(
            previous["start"] + previous["length"] + len(turn_end), lit(0)
        )
        start = turn_start + F.length(turn["header"])
        length = F.length(turn["body"])
        return concat(
            body_spans, array(struct(start.alias("start"), length.alias("length")))
        )

    def is_loss_target(_: Column, i: Column) -> Column:
        return (i >= col("n_repeated")) & col("shown")[i]["is_target"]

    def add_turn_tokens(total: Column, turn: Column) -> Column:
        return total + turn["after"] - turn["before"]

    body_spans = aggregate(
        "shown", array().cast("array<struct<start int, length int>>"), append_body_span
    )
    rendered_turns = transform(
        "shown", lambda turn: concat(turn["header"], turn["body"], lit(turn_end))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "n_turns",
        "n_repeated",
        array_join(rendered_turns, "").alias("text"),
        F.filter(body_spans, is_loss_target).alias("loss_spans"),
        aggregate("shown", lit(0).cast("bigint"), add_turn_tokens).alias("n_tokens"),
    ).withColumn("oversized", col("n_tokens") > budget.max_tokens)
