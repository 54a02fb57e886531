"""Weighted MinHash over TF-IDF weighted shingles, using consistent weighted sampling.

A document's *profile* holds the fields needed to compare it with other documents:

``shingles``, ``weights``  shingles that also occur in another text, ascending, and their weights
``shared``, ``total``      total weight of the shared shingles, and of all shingles
``rarity``                 mean IDF, which is lowest for the original among its edited copies
``signature``              one integer per band, packing that band's four 16-bit samples
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from millrace.llm.arrays import (
    ArrowColumn,
    from_lists,
    lengths_to_offsets,
    is_run_start,
    iter_text_chunk_slices,
    to_lists,
    to_numpy,
)
from millrace.llm.fingerprints import (
    GOLDEN_RATIO_64,
    partition_into_buckets,
    mix64,
    fingerprint_text_windows,
)
from millrace.workspace import Materializer

SAMPLES_PER_BAND = 4
_SHINGLES_PER_BATCH = 128

_COUNTS_DDL = "pack int, shingles array<bigint>, counts array<bigint>"
_PROFILE_DDL = (
    "doc_id bigint, shingles array<bigint>, weights array<float>, shared double, total double,"
    " rarity double, signature array<bigint>"
)
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float32()),
        "shared": pa.float64(),
        "total": pa.float64(),
        "rarity": pa.float64(),
        "signature": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Each shingle of ``shingle_words`` words is weighted by its term frequency times its IDF,
    ``1 + ln((1 + num_docs) / (1 + doc_frequency))``, floored at ``idf_floor`` times the IDF of a
    unique shingle. Without the floor, a text duplicated a million times would weigh less than the
    few edits in each copy. With 32 ``bands``, the false negative rate at similarity 0.8 is about
    1 in 20 million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    idf_floor: float = 0.5

    def idf(self, doc_frequencies: np.ndarray, num_docs: int) -> np.ndarray:
        """Compute the floored IDF for each document frequency in a corpus of ``num_docs`` texts."""
        floor = self.idf_floor * (1 + math.log((1 + num_docs) / 2))
        return np.maximum(1 + np.log((1 + num_docs) / (1 + doc_frequencies)), floor)

    def reached(
        self, intersection: np.ndarray, total: np.ndarray, other_total: np.ndarray
    ) -> np.ndarray:
        """Return whether the Jaccard similarity computed from these weights meets the threshold."""
        return intersection >= (self.threshold - 1e-9) * (
            total + other_total - intersection
        )


def compute_intersection_weight(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each shingle that occurs in both profiles."""
    indices = np.searchsorted(shingles[:-1], other_shingles)
    min_weights = np.minimum(weights[indices], other_weights)
    return min_weights[shingles[indices] == other_shingles].sum(dtype=np.float64)


def draw_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return 16-bit sample hashes using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two weighted sets agree on a sample is their weighted Jaccard similarity.
    """
    sample_idx = np.arange(num_samples)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    selected = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        keys = shingles[batch].view(np.uint64)
        r, c, beta = _generate_variates(keys, num_samples)
        t = np.floor(np.log(weights[batch, None]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        batch_samples = keys[min_idx] + GOLDEN_RATIO_64 * t[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        selected = np.where(
            log_a[min_idx, sample_idx] < min_log_a, batch_samples, selected
        )
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
    return mix64(selected).astype(np.uint16)


def _generate_variates(
    keys: np.ndarray, num_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deterministically generate two Gamma(2, 1) variates and one uniform per key and sample."""
    streams = GOLDEN_RATIO_64 * np.arange(
        1, 5 * num_samples // 2 + 1, dtype=np.uint64
    ).reshape(5, 1, -1)
    bits = mix64(keys[:, None] + streams).view(np.uint32)
    uniform = ((bits >> 8) | 1).view(np.int32).astype(np.float32) * np.float32(2**-24)
    return (
        -np.log(uniform[0] * uniform[1]),
        -np.log(uniform[2] * uniform[3]),
        uniform[4],
    )


def profiles(
    docs: DataFrame, buckets: int, config: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    """Build profiles for the documents with enough shared weight to have a near duplicate.

    ``docs`` has columns ``doc_id``, ``text`` and ``pack``, which identifies a partition of
    co-located rows that fits in one task. Shingles are pre-aggregated per partition, summed in
    ``buckets`` hash buckets and shuffled back by partition, so a shingle that occurs in every
    document costs no more than one that occurs in every partition.
    """
    partial_counts = docs.mapInArrow(
        partial(_count_partition_frequencies, config.shingle_words, buckets),
        f"bucket int, {_COUNTS_DDL}",
    )

    def repartition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(buckets, partition_col).groupBy(partition_col)

    doc_frequencies = materializer(
        repartition_and_group(partial_counts, "bucket").applyInArrow(
            _aggregate_shared_frequencies, _COUNTS_DDL
        )
    )
    num_docs = docs.count()

    def build_profiles(partition: pa.Table, shared_frequencies: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(
                _build_partition_profiles(
                    partition, shared_frequencies, num_docs, config
                )
            ),
            _PROFILE_SCHEMA,
        )

    cogrouped = repartition_and_group(docs, "pack").cogroup(
        repartition_and_group(doc_frequencies, "pack")
    )
    return materializer(cogrouped.applyInArrow(build_profiles, _PROFILE_DDL))


def _count_shingles(
    texts: ArrowColumn, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their counts and the per-text offsets."""
    shingles, lengths = fingerprint_text_windows(texts, width, pad=True)
    offsets = lengths_to_offsets(lengths)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][lengths > 0]] = True
    run_starts = np.flatnonzero(is_first)
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(is_first)),
        np.searchsorted(run_starts, offsets),
    )


def _count_partition_frequencies(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for partition_id in batch["pack"].unique():
            texts = batch["text"].filter(pc.equal(batch["pack"], partition_id))
            for chunk in iter_text_chunk_slices(texts):
                shingles, _, _ = _count_shingles(texts[chunk], width)
                shingles, counts = np.unique(shingles, return_counts=True)
                bucket_ids, offsets, order = partition_into_buckets(shingles, buckets)
                list_columns = [
                    to_lists(values[order], offsets) for values in (shingles, counts)
                ]
                names = ["bucket", "pack", "shingles", "counts"]
                yield pa.record_batch(
                    [
                        np.int32(bucket_ids),
                        pa.repeat(partition_id, len(bucket_ids)),
                        *list_columns,
                    ],
                    names,
                )


def _aggregate_shared_frequencies(bucket: pa.Table) -> pa.Table:
    """Replace partial counts with global document frequencies, dropping single-document shingles."""
    shingles, offsets = from_lists(bucket["shingles"])
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    sums = np.add.reduceat(
        from_lists(bucket["counts"])[0][order], np.flatnonzero(is_first)
    )
    doc_frequencies = np.empty(len(shingles), np.int64)
    doc_frequencies[order] = sums[np.cumsum(is_first) - 1]
    shared_idx = np.flatnonzero(doc_frequencies > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    list_columns = [
        to_lists(values[shared_idx], offsets) for values in (shingles, doc_frequencies)
    ]
    return pa.table(
        [bucket["pack"], *list_columns], ["pack", "shingles", "counts"]
    ).filter(np.diff(offsets) > 0)


def _build_partition_profiles(
    partition: pa.Table,
    shared_frequencies: pa.Table,
    num_docs: int,
    config: SimilarityConfig,
) -> Iterator[dict]:
    shared_shingles, shared_counts = (
        pc.list_flatten(shared_frequencies[name]) for name in ("shingles", "counts")
    )
    for chunk in iter_text_chunk_slices(partition["text"]):
        shingles, counts, offsets = _count_shingles(
            partition["text"][chunk], config.shingle_words
        )
        matched_counts = shared_counts.take(pc.index_in(shingles, shared_shingles))
        doc_frequencies = to_numpy(matched_counts.fill_null(1))
        weights = (counts * config.idf(doc_frequencies, num_docs)).astype(np.float32)
        for doc_id, (start, end) in zip(
            to_numpy(partition["doc_id"][chunk]), pairwise(offsets)
        ):
            shared_idx = start + np.flatnonzero(doc_frequencies[start:end] > 1)
            total_weight = weights[start:end].sum(dtype=float)
            shared_weight = weights[shared_idx].sum(dtype=float)
            # Upper bound on similarity: the best possible match contains exactly the shared shingles.
            if len(shared_idx) and config.reached(
                shared_weight, total_weight, shared_weight
            ):
                num_samples = config.bands * SAMPLES_PER_BAND
                signature = draw_weighted_samples(
                    shingles[start:end], weights[start:end], num_samples
                )
                yield {
                    "doc_id": doc_id,
                    "shingles": shingles[shared_idx],
                    "weights": weights[shared_idx],
                    "shared": shared_weight,
                    "total": total_weight,
                    "rarity": total_weight / counts[start:end].sum(),
                    "signature": signature.view(np.int64),
                }
