"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Texts whose signatures match in an LSH band share a bucket, and are linked if their weighted
Jaccard similarity meets the threshold. Each connected component of the resulting graph is a
cluster, identified by ``class_id``. Buckets are never capped or exploded into pairs:

1. Exact duplicates are reduced to a single text.
2. Each text is verified against the most representative text in its buckets. This resolves a group
   of near-identical texts of any size with one comparison per text.
3. Buckets that still contain multiple clusters are split into tiles, which compare every text
   outside the bucket's largest cluster with all others: first by signature, then by shingles.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from millrace.llm import columns, weighted_minhash
from millrace.llm.arrays import ArrowColumn, from_lists, to_numpy
from millrace.llm.components import connected_components
from millrace.llm.weighted_minhash import (
    SAMPLES_PER_BAND,
    SimilarityConfig,
    compute_intersection_weight,
)
from millrace.plans.sizing import get_shuffle_partitions
from millrace.workspace import Materializer, intermediates, materialize

_TEXT_BYTES_PER_PARTITION = 12 * 1024**2
# Cost of a text's signature and row, added to its shingle count when sizing tiles.
_ROW_OVERHEAD = 200
# Prune pairs whose signature agreement is this many standard deviations below the threshold.
_SIGNATURE_DEVIATIONS = 6
_TILE_KEYS = ["band", "key", "first_block", "second_block"]


def duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest id in its cluster.

    Words are not normalized, and document frequencies count each distinct text once. A text
    shorter than the shingle width forms a single shingle. Null texts and texts without words never
    match. Rows with a null id are dropped, and only one row is used per id. Columns other than
    ``doc_id`` and ``text`` are ignored.

    ``block_shingles`` bounds memory usage per tile and does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    with intermediates(docs.sparkSession, "near_duplicates") as materializer:
        exact_clusters = _find_exact_duplicates(docs, materializer)
        profiles = _profile_distinct_texts(docs, exact_clusters, config, materializer)
        components = connected_components(
            _link_to_representatives(profiles, config, materializer), materializer
        )
        members = _relabel(profiles.withColumn("class_id", col("doc_id")), components)
        tiles = _assign_tiles(members, block_shingles, materializer)
        edges = _find_links_within_tiles(tiles, profiles, config)
        clusters = _relabel(
            exact_clusters, connected_components(edges.union(components), materializer)
        )
        return materialize(clusters.select("doc_id", "class_id"), "duplicate_classes")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from :func:`duplicate_classes`.

    Rows with a null id pass through without a shuffle. Rows that share an id are deduplicated,
    with each task dropping its duplicates before the shuffle, so neither case causes skew.
    """
    doc_id = col("doc_id")
    duplicates = duplicate_classes(docs, config).filter(doc_id != col("class_id"))
    packed_df = columns.pack_row_struct(docs, doc_id=doc_id.cast("bigint"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    unique_by_id = (
        packed_df.filter(doc_id.isNotNull())
        .withColumn("place", row_number)
        .filter(col("place") == 1)
    )
    deduplicated_df = unique_by_id.join(duplicates, "doc_id", "anti")
    return columns.unpack_row_struct(deduplicated_df).union(
        docs.filter(doc_id.isNull())
    )


def _with_digest(docs: DataFrame) -> DataFrame:
    text = col("text")
    return docs.withColumn(
        "digest", when(text.rlike(columns.WORD_PATTERN), unhex(sha2(text, 256)))
    )


def _find_exact_duplicates(docs: DataFrame, keep: Materializer) -> DataFrame:
    """Return each id with its text's ``digest``, ``bytes`` and the smallest id with that text."""
    text_stats = struct("digest", octet_length("text").alias("bytes"))
    digests = _with_digest(docs).select("doc_id", text_stats.alias("text"))
    digests = digests.groupBy("doc_id").agg(F.max("text").alias("text"))
    digests = keep(digests.select("doc_id", "text.*"))
    canonical_ids = keep(
        digests.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    blank_docs = digests.filter(isnull("digest")).withColumn("class_id", col("doc_id"))
    return keep(digests.join(canonical_ids, "digest").unionByName(blank_docs))


def _profile_distinct_texts(
    docs: DataFrame,
    exact_clusters: DataFrame,
    config: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    canonical_docs = exact_clusters.filter(col("doc_id") == col("class_id"))
    text_bytes = canonical_docs.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_PARTITION),
        get_shuffle_partitions(docs.sparkSession),
    )
    return weighted_minhash.profiles(
        keep(partition_texts(docs, canonical_docs, num_partitions)),
        num_partitions,
        config,
        keep,
    )


def partition_texts(docs: DataFrame, selected_docs: DataFrame, packs: int) -> DataFrame:
    """Return one ``text`` per selected ``doc_id``, in ``packs`` partitions, using one shuffle."""
    # Spark would push a semi join below the repartition and shuffle all texts twice.
    texts, ids = (
        df.repartition(packs, "doc_id") for df in (docs, selected_docs.select("doc_id"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("digest"))
    )
    return (
        _with_digest(texts.join(ids, "doc_id"))
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("doc_id", "text", spark_partition_id().alias("pack"))
    )


def _relabel(members: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` in ``members`` with the root of its connected component."""
    joined = members.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")


def _explode_lsh_bands(profiles: DataFrame) -> DataFrame:
    return profiles.select("*", posexplode("signature").alias("band", "key"))


def _split_weighted_sets(
    shingles: ArrowColumn, weights: ArrowColumn
) -> list[tuple[np.ndarray, ...]]:
    (shingles, offsets), (weights, _) = from_lists(shingles), from_lists(weights)
    return [
        (shingles[start:end], weights[start:end]) for start, end in pairwise(offsets)
    ]


def _link_to_representatives(
    profiles: DataFrame, config: SimilarityConfig, keep: Materializer
) -> DataFrame:
    bands_df = _explode_lsh_bands(profiles.select("doc_id", "rarity", "signature"))
    representative = F.min(struct("rarity", "doc_id")).alias("typical")
    buckets = bands_df.groupBy("band", "key").agg(
        representative, count("*").alias("texts")
    )
    candidates = (
        bands_df.join(keep(buckets.filter(col("texts") > 1)), ["band", "key"])
        .groupBy("doc_id")
        .agg(F.min("typical")["doc_id"].alias("other_id"))
        .filter(col("doc_id") != col("other_id"))
    )

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = left, right
        weighted_sets = (
            _split_weighted_sets(side.field("shingles"), side.field("weights"))
            for side in sides
        )
        intersections = np.array(
            [compute_intersection_weight(*a, *b) for a, b in zip(*weighted_sets)]
        )
        totals = (to_numpy(side.field("total")) for side in sides)
        return pa.array(config.reached(intersections, *totals))

    sets_df = profiles.select(
        "doc_id", struct("shingles", "weights", "total").alias("one")
    )
    pairs = candidates.join(sets_df, "doc_id").join(
        sets_df.toDF("other_id", "other"), "other_id"
    )
    return pairs.filter(is_similar("one", "other")).select("doc_id", "other_id")


def _assign_tiles(
    members: DataFrame, block_shingles: int, keep: Materializer
) -> DataFrame:
    """Return one row per member and tile for buckets with multiple clusters, omitting shingles.

    A bucket's minority texts, those outside its largest cluster, fill the first blocks, and the
    largest cluster fills the rest. A tile pairs a minority block with itself or any later block.
    If all minority texts are already in one cluster, they are compared only with the largest.
    """
    row_cost = (size("shingles") + _ROW_OVERHEAD).alias("load")
    members = keep(
        members.select("doc_id", "class_id", "shared", "total", "signature", row_cost)
    )
    bands_df = _explode_lsh_bands(members)
    multi_cluster_buckets = keep(
        bands_df.groupBy("band", "key", "class_id")
        .agg(F.sum("load").alias("load"))
        .groupBy("band", "key")
        .agg(
            F.max(struct("load", "class_id"))["class_id"].alias("largest"),
            ceil(F.max("load") / block_shingles).alias("largest_blocks"),
            ceil((F.sum("load") - F.max("load")) / block_shingles).alias(
                "stray_blocks"
            ),
            count("*").alias("classes"),
        )
        .filter(col("stray_blocks") > 0)
    )
    minority_blocks = col("stray_blocks")
    largest_blocks = col("largest_blocks")
    doc_hash = xxhash64("doc_id")
    is_minority = col("class_id") != col("largest")
    block = when(is_minority, pmod(doc_hash, minority_blocks)).otherwise(
        minority_blocks + pmod(doc_hash, largest_blocks)
    )
    paired_block_start = when(
        is_minority & (col("classes") == 2), minority_blocks
    ).otherwise(0)
    paired_block_end = when(is_minority, minority_blocks + largest_blocks).otherwise(
        minority_blocks
    )
    return (
        bands_df.join(multi_cluster_buckets, ["band", "key"])
        .withColumn("block", block)
        .withColumn(
            "partner", explode(sequence(paired_block_start, paired_block_end - 1))
        )
        .withColumn("first_block", least("block", "partner"))
        .withColumn("second_block", greatest("block", "partner"))
        .select(
            *_TILE_KEYS, "block", "doc_id", "class_id", "shared", "total", "signature"
        )
    )


def _iter_candidates(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices from the tile's first block with their candidate matches in the second.

    A pair that matches in several bands is emitted only for the first of those bands.
    """
    band, _, first_block, second_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    block, doc_id, class_id, shared, total = (
        to_numpy(tile[name])
        for name in ("block", "doc_id", "class_id", "shared", "total")
    )
    band_keys = from_lists(tile["signature"])[0].reshape(len(tile), -1)
    samples = band_keys.view(np.uint16)
    threshold = config.threshold
    std_dev = math.sqrt(threshold * (1 - threshold) / (config.bands * SAMPLES_PER_BAND))
    in_second_block = block == second_block
    for row in np.flatnonzero(block == first_block):
        needs_comparison = in_second_block & (class_id != class_id[row])
        if first_block == second_block:
            needs_comparison &= doc_id > doc_id[row]
        can_match = config.reached(np.minimum(shared, shared[row]), total, total[row])
        candidates = np.flatnonzero(needs_comparison & can_match)
        candidates = candidates[
            (band_keys[candidates, :band] != band_keys[row, :band]).all(axis=1)
        ]
        agreement = (samples[candidates] == samples[row]).mean(axis=1)
        candidates = candidates[
            agreement >= threshold - _SIGNATURE_DEVIATIONS * std_dev
        ]
        if len(candidates):
            yield row, candidates


def _find_links_within_tiles(
    tiles: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between matching clusters. A tile with n clusters emits at most n - 1."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in _iter_candidates(tile, config):
            is_candidate[row] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        weighted_sets = _split_weighted_sets(tile["shingles"], tile["weights"])
        class_id = to_numpy(tile["class_id"]).copy()
        total = to_numpy(tile["total"])
        edges = []
        for row, candidates in _iter_candidates(tile, config):
            for candidate in candidates:
                left_cluster = class_id[row]
                right_cluster = class_id[candidate]
                if left_cluster != right_cluster and config.reached(
                    compute_intersection_weight(
                        *weighted_sets[row], *weighted_sets[candidate]
                    ),
                    total[row],
                    total[candidate],
                ):
                    edges.append((left_cluster, right_cluster))
                    class_id[class_id == right_cluster] = left_cluster
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    candidates_df = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        filter_candidates, tiles.schema
    )
    with_shingles_df = candidates_df.join(
        profiles.select("doc_id", "shingles", "weights"), "doc_id"
    )
    return with_shingles_df.groupBy(*_TILE_KEYS).applyInArrow(
        verify_candidates, "one bigint, other bigint"
    )
