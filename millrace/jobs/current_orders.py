"""A materialized view of current order totals per item, maintained from a changelog.

Each message upserts an order by key, and a null payload is a tombstone that cancels it. Each
micro-batch retracts superseded orders from the totals, so it writes only affected keys and items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    log2,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.json_values import json_number, parse_json
from millrace.jobs.inputs import shop_topic
from millrace.plans.barrier import evaluate_once
from millrace.streaming.runs import Run, await_queries, create_scratch_run
from millrace.streaming.sinks import KeyedTable, fan_out
from millrace.streaming.topics import ARRIVAL_ORDER

_ORDER_SCHEMA = "struct<item string, price variant>"
_SCALED_PRICE_TYPE = "decimal(37,19)"
_TOTAL_KEYS = ["item", "unit"]
_TOTAL_SCHEMA = (
    f"item string, unit double, orders bigint, units {_SCALED_PRICE_TYPE}, gone boolean"
)


def parse_order_changes(messages: DataFrame) -> DataFrame:
    """Parse keyed messages into order changes with ``item``, ``price`` and ``cancelled``.

    Payloads that are neither null nor a JSON object are skipped. Non-numeric prices become null.
    """
    is_cancelled = col("payload").isNull()
    keyed = messages.filter(col("msg_key").isNotNull())
    parsed = evaluate_once(keyed, "body", parse_json(col("payload"), _ORDER_SCHEMA))
    return parsed.filter(is_cancelled | col("body").isNotNull()).select(
        "msg_key",
        *ARRIVAL_ORDER,
        "body.item",
        json_number(col("body.price")).alias("price"),
        is_cancelled.alias("cancelled"),
    )


@dataclass(frozen=True)
class CurrentOrders:
    """Materialized view of each order's latest change and per-item totals, under ``path``."""

    spark: SparkSession
    path: str

    @property
    def orders(self) -> KeyedTable:
        """The latest change per key. Tombstones are kept to supersede late, older changes."""
        return KeyedTable(self.spark, f"{self.path}/orders", ["msg_key"], ARRIVAL_ORDER)

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/totals", _TOTAL_KEYS, tombstone="gone"
        )

    def maintain(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Create the view if it does not exist and update it from the ``messages`` stream."""
        changes = parse_order_changes(messages)
        self.orders.create(changes.schema)
        self._totals.create(StructType.fromDDL(_TOTAL_SCHEMA))
        # Commit totals first, so a retried batch can still read the orders it needs to retract.
        return run.to_handler(changes, fan_out(self._adjust_totals, self.orders.merge))

    def read(self) -> DataFrame:
        """Return ``order_count`` and ``total_price`` per item as of the last committed batch."""
        total = F.sum(col("units").cast("double") * col("unit")).alias("total_price")
        return (
            self._totals.read()
            .groupBy("item")
            .agg(F.sum("orders").alias("order_count"), total)
        )

    def _adjust_totals(self, batch: DataFrame, batch_id: int) -> None:
        key = struct(*_TOTAL_KEYS).alias("key")
        existing = self._totals.read().select(
            key, struct("orders", "units").alias("old")
        )
        deltas = _compute_total_deltas(
            self.orders.read().join(batch, "msg_key", "semi"), batch
        )
        sums = deltas.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in ("orders", "units"))
        )
        orders = col("orders") + coalesce("old.orders", lit(0))
        units = coalesce(col("units") + col("old.units"), "units").cast(
            _SCALED_PRICE_TYPE
        )
        updated_totals = sums.join(existing, "key", "left").select(
            "key.*",
            orders.alias("orders"),
            units.alias("units"),
            (orders == 0).alias("gone"),
        )
        self._totals.merge(updated_totals, batch_id)


def _compute_total_deltas(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute ``orders`` and ``units`` deltas for the item totals, negated for retractions."""
    order = struct("item", "price", "cancelled")
    combined = existing.withColumn("old", order).unionByName(
        changes, allowMissingColumns=True
    )
    versions = combined.groupBy("msg_key").agg(
        create_map(
            lit(-1), F.max("old"), lit(1), max_by(order, struct(*ARRIVAL_ORDER))
        ).alias("sides")
    )
    deltas = versions.select(explode("sides").alias("orders", "order")).filter(
        "NOT order.cancelled"
    )
    unit, units = _scale_price(col("order.price"))
    signed_units = when(col("orders") > 0, units).otherwise(-units)
    return deltas.select(
        "order.item", unit.alias("unit"), "orders", signed_units.alias("units")
    )


def _scale_price(price: Column) -> tuple[Column, Column]:
    """Split ``price`` into a unit (a nearby power of 256) and a decimal number of those units.

    Floating-point addition is not reversible: adding and retracting one huge price would
    permanently lose precision in the total. Decimals of similar magnitude cancel exactly. An
    infinite price is used as its own unit.
    """
    is_finite = F.abs(price) < float("inf")
    exponent = coalesce((log2(F.abs(price)) / 8).try_cast("int"), lit(0))
    unit = when(is_finite, F.pow(256, exponent)).otherwise(price)
    return unit, when(is_finite, price / unit).otherwise(1).cast("decimal(22,19)")


def current_orders_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders changelog and return the current order count and total price per item."""
    scratch_dir, run = create_scratch_run(spark, "current_orders")
    view = CurrentOrders(spark, f"{scratch_dir}/view")
    await_queries(
        [view.maintain(shop_topic(data_dir, "orders").stream(spark, run), run)]
    )
    return view.read()
