"""Sampling and repeating sources until they reach target weights, by thresholds on a hash.

A source is taken whole as often as fits in its target. The rest comes from the documents whose
*draw*, a hash of the id, lies below a threshold. The threshold is found without sorting any
document: sizes are summed by the first bits of the draw, and only the bucket in which the target
falls is refined by further bits. One draw serves all budgets, so their mixes are nested: a
smaller mix is part of every larger one. Only built-in functions run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millrace.llm import columns
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_row_number
from millrace.plans.slices import asc
from millrace.workspace import Materializer, intermediates, materialize

_SAMPLING_HASH_BITS = 60
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class MixPlan:
    """A planned mix, with one row of ``sources`` for each source."""

    sources: DataFrame
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``source_size``, and for each budget the ``targets`` and their ``copies``.

        These replace columns of the same names. A source that was not planned for gets nulls.
        """
        rows = columns.pack_row_struct(
            docs, key=_source_key(), draw=_sampling_hash(self.seed)
        )
        rows = lookup_join(rows, self.sources, "key", "left")

        def copies(cut: Column) -> Column:
            return cut["epochs"] + (col("draw") < cut["threshold"]).cast("int")

        return columns.unpack_row_struct(
            rows,
            source_size=col("source_size"),
            targets=col("cuts.target"),
            copies=transform("cuts", copies),
        )

    def take(self, docs: DataFrame, budget: int = -1) -> DataFrame:
        """Each row of ``docs`` as often as the mix has it, for the ``budget`` of that index."""
        rows = self.with_copies(
            columns.pack_row_struct(docs, doc_id=col("doc_id"), source=col("source"))
        )
        copies = element_at("copies", budget if budget < 0 else budget + 1)
        return columns.unpack_row_struct(
            rows.select("row", explode(array_repeat(lit(0), copies)))
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``: ``cycle`` over and over, by code point with null last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    numbered = with_row_number(sources, [], [asc("source")], "place")
    index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit([float(each) for each in cycle])[index].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix for each of the ``budgets``, which are multiples of the total size.

    ``sizes`` has ``doc_id``, ``source`` and ``size``, in any unit such as tokens, and is read
    several times. ``weights`` has ``source`` and ``weight``. A budget is shared by weight, but no
    target exceeds ``max_epochs`` times its source; the excess goes to the others by weight.
    Documents are taken whole, so a source misses its target by at most half a document.

    Null is a source like any other, and a null size is 0. Nothing is taken from a source without
    a positive weight or size. Rows that share an id, or have none, are taken or left together.
    Further columns are ignored.
    """
    size = coalesce("size", lit(0)).cast("bigint").alias("size")
    draws = sizes.select(
        _source_key().alias("key"), _sampling_hash(seed).alias("draw"), size
    )
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    with intermediates(sizes.sparkSession, "mixing") as keep:
        sources = keep(
            draws.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "key", "left")
            .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        )
        targets = array(*_compute_target_sizes(sources, budgets, max_epochs))
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
            "int"
        )
        wanted = sources.select("*", posexplode(targets).alias("budget", "target"))
        wanted = wanted.withColumn("epochs", epochs)
        missing = col("target") - col("epochs") * col("source_size")
        searches = wanted.select("key", "budget", missing.alias("missing"))
        thresholds = _find_sampling_thresholds(
            draws, searches.filter(col("missing") > 0), keep
        )

        cut = struct("budget", "target", "epochs", "threshold")
        cuts = wanted.join(thresholds, ["key", "budget"], "left").fillna(
            {"threshold": 0}
        )
        cuts = cuts.groupBy("key", "source_size").agg(sort_array(collect_list(cut)))
        return MixPlan(
            materialize(cuts.toDF("key", "source_size", "cuts"), "mix"), seed
        )


def _source_key() -> Column:
    return columns.null_safe_key("source")


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(f"mix {seed}"), col("doc_id").cast("string"))
    return shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS)


def _compute_target_sizes(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> list[Column]:
    """Raise the size per unit of weight, for all budgets at once, until no more sources fill up."""
    weight = col("weight")
    limit = max_epochs * col("source_size")

    def reshare(budget: float, level: float) -> Column:
        full = level * weight >= limit
        left = budget * F.sum("source_size") - F.sum(when(full, limit).otherwise(0))
        return greatest(try_divide(left, F.sum(when(~full, weight))), lit(level))

    levels, raised = None, [0.0] * len(budgets)
    while raised != levels:
        levels = raised
        raised = list(sources.agg(*map(reshare, budgets, levels)).first())
    return [least(level * weight, limit.cast("double")) for level in levels]


def _find_sampling_thresholds(
    draws: DataFrame, searches: DataFrame, keep: Materializer
) -> DataFrame:
    """For each search, the draw below which the sizes come closest to what is ``missing``."""
    searches = searches.withColumn("bucket", lit(0).cast("bigint"))
    found = []
    missing, size = col("missing"), col("size")
    so_far = F.sum("size").over(Window.partitionBy("key", "budget").orderBy("bucket"))
    for shift in range(_SAMPLING_HASH_BITS, 0, -_BITS_PER_PASS):
        inside = struct("key", shiftright("draw", shift).alias("bucket"))
        boundaries = searches.select(
            struct("key", "bucket").alias("inside"), "budget", "missing"
        )
        finer = shiftright("draw", shift - _BITS_PER_PASS).alias("bucket")
        searches = keep(
            lookup_join(draws.withColumn("inside", inside), boundaries, "inside")
            .groupBy("key", "budget", "missing", finer)
            .agg(
                F.sum(size).alias("size"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("before", so_far - size)
            .filter((col("before") < missing) & (missing <= col("before") + size))
            .withColumn("missing", missing - col("before"))
        )
        threshold = (col("low") + (2 * missing >= size).cast("int")).alias("threshold")
        found.append(searches.filter("low = high").select("key", "budget", threshold))
        searches = searches.filter("low < high")
        if searches.isEmpty():
            break
    return reduce(DataFrame.union, found)
