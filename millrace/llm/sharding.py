"""Shards under a byte limit, by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Every row has an address of hash bits, and a bucket holds the addresses with one prefix. Starting
from a single bucket, only those over the limit are split on their next bit. So when a corpus
grows, a shard either stays as it is or splits, and no row moves between existing shards.

A bucket is numbered by its prefix behind a leading 1 bit: the whole corpus is 1, its halves are
2 and 3, and the parent of any bucket is its number shifted right. Only built-in functions run.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from millrace.llm import columns
from millrace.operators.joins import lookup_join
from millrace.sources.formats import store
from millrace.workspace import Materializer, intermediates, materialize

ADDRESS_BITS = 62
# The first bits come from the id, so it alone finds a shard. The text tells apart a hot id's rows.
_ID_BITS = 40
# One pass counts this many bits deeper than even buckets would need, and no more than the most.
_SPARE_BITS = 4
_MAX_BITS_PER_PASS = 16


@dataclass(frozen=True)
class Directory:
    """Tables from a ``slot``, the first ``depth`` bits of an address, to the shard that holds it.

    Each of the ``pages``, by depth, covers only the slots that the one before left too large.
    """

    pages: dict[int, DataFrame]

    def shards(self) -> DataFrame:
        """One row per ``shard``, with its ``depth``, ``prefix``, ``shard_bytes`` and ``n_docs``.

        A shard is ``oversized`` only if no bit can split it: it holds one row larger than the
        limit, or rows that are equal in both id and text.
        """
        return reduce(DataFrame.union, self.pages.values()).select("entry.*").distinct()

    def assign(self, docs: DataFrame) -> DataFrame:
        """The ``docs`` that were planned for, each with its ``shard``."""
        rows = columns.pack_row_struct(
            docs, address=_address(), shard=lit(None).cast("bigint")
        )
        for depth, page in self.pages.items():
            slots = page.select("slot", col("entry.shard").alias("found"))
            rows = lookup_join(
                rows.withColumn("slot", _bucket(depth)), slots, "slot", "left"
            )
            rows = rows.withColumn("shard", coalesce("shard", "found")).drop("found")
        return columns.unpack_row_struct(rows, shard=col("shard"))


def text_bytes() -> Column:
    """What a row counts towards the limit: its text in UTF-8, and nothing if that is null."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def plan_directory(docs: DataFrame, max_bytes: int) -> Directory:
    """The directory that splitting one bucket at a time would reach, in a few passes.

    A pass sums the bytes by a deep prefix and rolls those sums up, which decides many levels of
    splits at once. The texts are read once, and later passes see only the oversized slots.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    with intermediates(docs.sparkSession, "addresses") as keep:
        pending = keep(
            docs.select(_address().alias("address"), text_bytes().alias("bytes"))
        )
        largest, depth, pages = pending.agg(F.sum("bytes")).first()[0] or 0, 0, {}
        while largest is not None:
            needed = math.ceil(math.log2(max(largest / max_bytes, 1)))
            deeper = min(
                depth + min(needed + _SPARE_BITS, _MAX_BITS_PER_PASS), ADDRESS_BITS
            )
            pending = pending.withColumn("slot", _bucket(deeper))
            slots = keep(
                pending.groupBy("slot").agg(
                    F.sum("bytes").alias("bytes"),
                    count("*").alias("n_docs"),
                    F.min("address").alias("lowest"),
                    F.max("address").alias("highest"),
                )
            )
            pages[deeper] = materialize(
                _build_directory_page(slots, depth, deeper, max_bytes, keep),
                "directory",
            )
            unsettled = slots.join(pages[deeper], "slot", "anti")
            pending = pending.join(unsettled, "slot", "semi")
            largest, depth = unsettled.agg(F.max("bytes")).first()[0], deeper
    return Directory(pages)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard below ``path/shards``, and their list as ``path/directory``.

    Returns the stored rows with their ``shard``, which replaces a column of that name, and
    :meth:`Directory.shards`. ``docs`` has ``doc_id`` and ``text``, and other columns pass through.
    Every row is written, whatever is null or repeated. An empty table has no shards.
    """
    directory = plan_directory(docs, max_bytes)
    dealt = directory.assign(docs).repartition("shard")
    stored = store(dealt, f"{path}/shards", partition_by=["shard"])
    return stored, store(directory.shards(), f"{path}/directory")


def _address() -> Column:
    text_bits = ADDRESS_BITS - _ID_BITS
    by_id = shiftleft(shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS), text_bits)
    by_text = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - text_bits)
    return lit(1 << ADDRESS_BITS).bitwiseOR(by_id).bitwiseOR(by_text)


def _bucket(depth: int) -> Column:
    return shiftright("address", ADDRESS_BITS - depth)


def _build_directory_page(
    slots: DataFrame, top: int, bottom: int, max_bytes: int, keep: Materializer
) -> DataFrame:
    """The entry of each slot at depth ``bottom`` whose shard has a depth from ``top`` to there."""
    below = bottom - col("depth")
    final = keep(
        slots.withColumn("depth", explode(sequence(lit(top), lit(bottom))))
        .groupBy(
            call_function("shiftright", col("slot"), below).alias("shard"), "depth"
        )
        .agg(
            F.sum("bytes").alias("shard_bytes"),
            F.sum("n_docs").alias("n_docs"),
            (F.min("lowest") == F.max("highest")).alias("indivisible"),
        )
        .filter((col("shard_bytes") <= max_bytes) | col("indivisible"))
    )
    parents = final.select(col("shard").alias("parent"))
    shards = final.withColumn("parent", shiftright("shard", 1)).join(
        parents, "parent", "anti"
    )

    entry = struct(
        "shard",
        "depth",
        substr(F.bin("shard"), lit(2)).alias("prefix"),
        "shard_bytes",
        "n_docs",
        (col("shard_bytes") > max_bytes).alias("oversized"),
    )
    width = call_function("shiftleft", lit(1), below)
    covered = sequence(col("shard") * width, col("shard") * width + (width - 1))
    return shards.select(explode(covered).alias("slot"), entry.alias("entry"))
