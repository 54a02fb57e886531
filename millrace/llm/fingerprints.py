"""Vectorized 64-bit fingerprinting of words and word n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import (
    ArrowColumn,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    iter_text_chunk_slices,
)

_SPACE = 0x20
# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 128 * 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 ``values`` bijectively so that each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def compute_ngram_fingerprints(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``fingerprints``."""
    if not 0 < width <= len(fingerprints):
        return np.zeros(max(len(fingerprints) - width + 1, 0), np.uint64)
    # The n-gram length doubles with each bit of the width.
    combined, length = fingerprints, 1
    for bit in f"{width:b}"[1:]:
        scale = np.uint64(pow(int(GOLDEN_RATIO_64), length, 2**64))
        combined = combined[:-length] * scale + combined[length:]
        length = 2 * length
        if bit == "1":
            combined = combined[:-1] * GOLDEN_RATIO_64 + fingerprints[length:]
            length = length + 1
    return mix64(combined)


def find_duplicate_groups(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of each duplicated fingerprint, and the group offsets."""
    # Sorting values is much faster than argsort, so pack the indices into the low bits.
    index_mask = np.uint64((1 << len(fingerprints).bit_length()) - 1)
    packed = fingerprints.view(np.uint64) & ~index_mask
    packed |= np.arange(len(packed), dtype=np.uint64)
    packed.sort()
    indices = (packed[_has_equal_neighbor(packed | index_mask)] & index_mask).view(
        np.int64
    )
    indices = indices[np.argsort(fingerprints.view(np.uint64)[indices], kind="stable")]
    indices = indices[_has_equal_neighbor(fingerprints[indices])]
    return indices, np.append(
        np.flatnonzero(is_run_start(fingerprints[indices])), len(indices)
    )


def _has_equal_neighbor(values: np.ndarray) -> np.ndarray:
    is_singleton = is_run_start(values)
    is_singleton[:-1] &= is_singleton[1:]
    return ~is_singleton


def partition_into_buckets(
    fingerprints: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition ``fingerprints`` so that each bucket can be shuffled as one row of arrays.

    Returns the non-empty bucket ids, their offsets, and the indices that sort the input by bucket.
    """
    bucket_ids = fingerprints.view(np.uint64) % np.uint64(num_buckets)
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    counts = np.bincount(bucket_ids.view(np.int64))
    non_empty_buckets = np.flatnonzero(counts)
    return non_empty_buckets, lengths_to_offsets(counts[non_empty_buckets]), order


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the start and end byte offsets of each word in ``data`` as a two-row array."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges of ``data`` grouped by text via ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Words":
        """Split ``texts`` on ASCII whitespace. A null text has no words."""
        data, text_offsets = from_binary(texts)
        # Terminate each text with a space, and pad with eight more to keep 8-byte reads in bounds.
        data = np.insert(data, np.append(text_offsets[1:], [len(data)] * 8), _SPACE)
        starts, ends = find_word_boundaries(data)
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        )

    @classmethod
    def in_pieces(cls, texts: ArrowColumn) -> Iterator["Words"]:
        """Split ``texts`` into words one chunk at a time, which is faster than all at once."""
        return (
            cls.of(texts[chunk_slice])
            for chunk_slice in iter_text_chunk_slices(texts, _CHUNK_BYTES)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Compute each word's fingerprint from all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            masked = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(masked) + remaining.view(np.uint64))

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        block_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return hashes

    def windows(self, width: int, pad: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of each text's ``width``-word n-grams, and the count per text.

        With ``pad``, a text with words but fewer than ``width`` is zero-padded to a single n-gram.
        """
        word_hashes = self.fingerprints()
        counts = self.counts
        if pad:
            pad_lengths = np.where(counts > 0, np.maximum(width - counts, 0), 0)
            word_hashes = np.insert(
                word_hashes, np.repeat(self.offsets[1:], pad_lengths), 0
            )
            counts = counts + pad_lengths
        ngram_counts = np.maximum(counts - width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(counts)[:-1], ngram_counts)
        return (
            compute_ngram_fingerprints(word_hashes, width)[starts].view(np.int64),
            ngram_counts,
        )


def fingerprint_text_windows(
    texts: ArrowColumn, width: int, pad: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :meth:`Words.windows` for ``texts``, which must have at least one row."""
    fingerprints, ngram_counts = zip(
        *(words.windows(width, pad) for words in Words.in_pieces(texts))
    )
    return np.concatenate(fingerprints), np.concatenate(ngram_counts)
