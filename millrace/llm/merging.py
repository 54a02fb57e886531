"""Vectorized byte-pair encoding (BPE) merges over flat symbol arrays."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from millrace.llm.arrays import lengths_to_offsets, concat_ranges

_NO_MERGE = 2**31 - 1
_POSITION_BITS = 32
# Each merge takes one round, so the cost is quadratic in word length. Longer words use a heap.
MAX_VECTORIZED_WORD_LENGTH = 256


@dataclass(frozen=True)
class Merges:
    """A lookup table of mergeable symbol ``pairs``, with the rank and result of each merge.

    ``ranks`` and ``results`` end with a sentinel for unmergeable pairs. Lower ranks merge first.
    """

    symbol_count: int
    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int], scores: np.ndarray) -> "Merges":
        """Build the table from every split of a piece into two others, ranked by its score."""
        splits = [
            (vocab[text[:split_pos]] * len(scores) + vocab[text[split_pos:]], piece_id)
            for text, piece_id in vocab.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in vocab and text[split_pos:] in vocab
        ]
        pairs, results = np.array(splits, np.int64).reshape(-1, 2).T
        ranks = np.unique(-scores, return_inverse=True)[1][results]
        return cls(
            len(scores),
            pd.Index(pairs),
            np.append(ranks, _NO_MERGE),
            np.append(results, 0),
        )

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply merges to non-empty words of the given ``lengths`` until no pair is mergeable.

        Returns an array of symbols, and the start and length of each word within it.
        """
        merged = symbols.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        lengths = lengths.copy()
        is_long = lengths > MAX_VECTORIZED_WORD_LENGTH
        for word_index in np.flatnonzero(is_long):
            tail = merged[starts[word_index] :]
            pieces = self._merge_with_heap(tail[: lengths[word_index]])
            tail[: len(pieces)], lengths[word_index] = pieces, len(pieces)
        self._merge_in_rounds(merged, starts, lengths, np.flatnonzero(~is_long))
        return merged, starts, lengths

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) * self.symbol_count + right)

    def _merge_in_rounds(
        self,
        merged: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        word_indices: np.ndarray,
    ) -> None:
        """Merge each selected word's lowest-ranked pair per round, in place, leftmost on ties."""
        sizes = lengths[word_indices]
        symbols = merged[concat_ranges(starts[word_indices], sizes)]
        # Merge table index of the pair starting at each symbol, or -1 for a word's last symbol.
        pair_ids = self._find(symbols, np.roll(symbols, -1))
        pair_ids[np.cumsum(sizes) - 1] = -1
        while len(word_indices):
            offsets = lengths_to_offsets(sizes)
            sort_keys = (self.ranks[pair_ids] << _POSITION_BITS) | np.arange(
                len(symbols)
            )
            best_rank, best_pos = np.divmod(
                np.minimum.reduceat(sort_keys, offsets[:-1]), 2**_POSITION_BITS
            )

            done = best_rank == _NO_MERGE
            keep_mask = np.repeat(~done, sizes)
            merged[concat_ranges(starts[word_indices[done]], sizes[done])] = symbols[
                ~keep_mask
            ]
            lengths[word_indices[done]] = sizes[done]

            pos = best_pos[~done]
            word_starts = offsets[:-1][~done]
            word_ends = offsets[1:][~done]
            symbols[pos], pair_ids[pos], keep_mask[pos + 1] = (
                self.results[pair_ids[pos]],
                -1,
                False,
            )
            pos_with_prev = pos[pos > word_starts]
            pos_with_next = pos[pos + 2 < word_ends]
            pair_ids[pos_with_prev - 1] = self._find(
                symbols[pos_with_prev - 1], symbols[pos_with_prev]
            )
            pair_ids[pos_with_next] = self._find(
                symbols[pos_with_next], symbols[pos_with_next + 2]
            )
            symbols = symbols[keep_mask]
            pair_ids = pair_ids[keep_mask]
            word_indices = word_indices[~done]
            sizes = sizes[~done] - 1

    def _merge_with_heap(self, word: np.ndarray) -> list[int]:
        """Merge one long word in O(n log n), in the same order as :meth:`_merge_in_rounds`."""
        symbols: list[int | None] = [*word.tolist(), None]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        pair_ids = self._find(word[:-1], word[1:])
        heap = [
            (
                self.ranks[pair_ids[pos]],
                pos,
                symbols[pos],
                symbols[pos + 1],
                pair_ids[pos],
            )
            for pos in np.flatnonzero(pair_ids >= 0).tolist()
        ]
        heapq.heapify(heap)

        def push_candidate(pos: int, right: int | None) -> None:
            left = symbols[pos]
            if left is not None and right is not None:
                if (key := left * self.symbol_count + right) in self.pairs:
                    pair_id = self.pairs.get_loc(key)
                    heapq.heappush(
                        heap, (self.ranks[pair_id], pos, left, right, pair_id)
                    )

        while heap:
            _, pos, left, right, pair_id = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if symbols[pos] == left and symbols[right_pos] == right:
                symbols[pos], symbols[right_pos] = int(self.results[pair_id]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos], symbols[pos])
                push_candidate(pos, symbols[next_pos[pos]])
        return [symbol for symbol in symbols if symbol is not None]
