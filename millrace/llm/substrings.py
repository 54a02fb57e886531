"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference is all preceding text, split into blocks that overlap by ``window - 1``
words. Blocks are indexed by their window fingerprints, and the index links each document to the
blocks in which its windows first occur. Any other block would be redundant. The document is then
parsed greedily into factors, which are runs of words copied from the reference, and factors at
least one window long are removed.

Factors are verified word by word, so a fingerprint collision never removes text.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.llm import columns
from millrace.llm.arrays import (
    ArrowColumn,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunk_slices,
    to_binary,
    to_numpy,
)
from millrace.llm.fingerprints import (
    Words,
    partition_into_buckets,
    find_duplicate_groups,
    compute_ngram_fingerprints,
    mix64,
    fingerprint_text_windows,
    find_word_boundaries,
)
from millrace.plans.barrier import evaluate_once
from millrace.plans.sizing import get_shuffle_partitions
from millrace.workspace import intermediates, materialize

# Bytes of input text per index bucket. Each bucket is sorted in memory by a single task.
_TEXT_BYTES_PER_BUCKET = 8 * 1024**2
_MIN_LINK_TASKS = 32

# Shuffle numbers as binary, which Spark copies in bulk. Arrays are converted element by element.
_INDEX_ENTRY_DTYPES = {
    "fingerprints": np.int64,
    "doc_ids": np.int64,
    "blocks": np.int32,
}
_PACKED_LINK_DTYPE = np.dtype(
    [("doc_id", np.int64), ("source_id", np.int64), ("block", np.int32)]
)
_LINK_SCHEMA = "doc_id bigint, source_id bigint, block int"
_INDEX_ROW_SCHEMA = (
    "bucket int, fingerprints binary, doc_ids binary, blocks binary, links binary"
)
_PARSE_SCHEMA = (
    "text string, n_words bigint, n_removed bigint,"
    " factors array<struct<start bigint, length bigint, source_id bigint, source_start bigint>>"
)


class Factor(NamedTuple):
    """A run of ``length`` words at ``start`` matching document ``source_id`` at ``source_start``."""

    start: int
    length: int
    source_id: int
    source_start: int


class Passage(NamedTuple):
    """A span of text from document ``source_id``, beginning at word offset ``start``."""

    source_id: int
    start: int
    text: bytes


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, block_words: int = 256
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a lower offset in
    the same document, based on the original input. Every row is returned with its deduplicated
    ``text``, original ``n_words``, ``n_removed`` and ``factors`` (see :class:`Factor`; positions
    are zero-based word offsets). These replace columns of the same names; others pass through.

    Whitespace between retained words is preserved. Null, empty and short texts are unchanged, as
    are rows with a null id. Rows that share an id are not deduplicated against each other. Texts
    are never truncated, and parsing uses memory proportional to the text length.

    ``block_words`` does not affect the result: larger blocks mean fewer links in the index but
    more reference text to shuffle.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    with intermediates(docs.sparkSession, "block_index") as materializer:
        links = materializer(_find_block_links(texts, window, block_words))
        references = materialize(
            _gather_reference_blocks(texts, links, window, block_words), "references"
        )

    rows = columns.pack_row_struct(docs, doc_id=col("doc_id").cast("bigint"))
    rows = rows.join(references.hint("merge"), "doc_id", "left")
    parsed = evaluate_once(
        rows, "parse", _parse(window, "doc_id", "row.text", "reference")
    )
    result_cols = {
        name: col("parse")[name] for name in ("n_words", "n_removed", "factors")
    }
    return columns.unpack_row_struct(
        parsed, text=coalesce("parse.text", "row.text"), **result_cols
    )


def _find_block_links(texts: DataFrame, window: int, block_words: int) -> DataFrame:
    """Link each document to blocks containing earlier occurrences of all its duplicate windows."""
    spark = texts.sparkSession
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), get_shuffle_partitions(spark)
    )
    index = texts.mapInArrow(
        partial(_build_index_rows, window, block_words, buckets), _INDEX_ROW_SCHEMA
    )
    index = index.repartitionById(buckets, "bucket")
    # A passage's windows hash to many buckets, which all emit the same link. Every bucket sends a
    # row to every merge task, so the task count scales with cores rather than with data size.
    n_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LINK_TASKS)
    packed_links = index.groupBy("bucket").applyInArrow(
        lambda bucket: _find_bucket_links(bucket, n_tasks), "task int, links binary"
    )
    return (
        packed_links.repartitionById(n_tasks, "task")
        .mapInArrow(_unpack_link_rows, _LINK_SCHEMA)
        .distinct()
    )


def _build_index_rows(
    window: int, block_words: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield index entries, packed into one row per text chunk and bucket.

    Duplicates within a chunk are linked map-side and left out of the index. This prevents skew: a
    passage in millions of documents overloads neither one bucket nor the block where it first occurs.
    """
    for batch in batches:
        for chunk in iter_text_chunk_slices(batch["text"]):
            fingerprints, window_counts = fingerprint_text_windows(
                batch["text"][chunk], window
            )
            doc_ids = np.repeat(to_numpy(batch["doc_id"][chunk]), window_counts)
            blocks = (concat_ranges(0, window_counts) // block_words).astype(np.int32)
            duplicate_idx, links = _link_duplicates(fingerprints, doc_ids, blocks)

            unique_idx = np.delete(np.arange(len(fingerprints)), duplicate_idx)
            bucket_ids, offsets, order = partition_into_buckets(
                fingerprints[unique_idx], buckets
            )
            order = unique_idx[order]
            packed = [
                _pack(values[order], offsets)
                for values in (fingerprints, doc_ids, blocks)
            ]
            link_offsets = np.linspace(0, len(links), len(bucket_ids) + 1).astype(int)
            names = ["bucket", *_INDEX_ENTRY_DTYPES, "links"]
            yield pa.record_batch(
                [np.int32(bucket_ids), *packed, _pack(links, link_offsets)], names
            )


def _find_bucket_links(bucket: pa.Table, n_tasks: int) -> pa.Table:
    """Find the links in one index bucket and repack them by task, hash-partitioned on ``doc_id``."""
    entries = [
        _unpack(bucket[name], dtype) for name, dtype in _INDEX_ENTRY_DTYPES.items()
    ]
    links = np.concatenate(
        [_link_duplicates(*entries)[1], _unpack(bucket["links"], _PACKED_LINK_DTYPE)]
    )
    task_ids, offsets, order = partition_into_buckets(
        mix64(links["doc_id"].view(np.uint64)), n_tasks
    )
    return pa.table(
        {"task": np.int32(task_ids), "links": _pack(links.take(order), offsets)}
    )


def _unpack_link_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack links into one row each, deduplicating within each chunk."""
    for batch in batches:
        for chunk in iter_text_chunk_slices(batch["links"]):
            links = _unpack(batch["links"][chunk], _PACKED_LINK_DTYPE)
            yield from _deduplicate_links(
                *(links[name] for name in _PACKED_LINK_DTYPE.names)
            ).to_batches()


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(values.view(np.uint8), offsets * values.itemsize).cast(pa.binary())


def _unpack(packed: ArrowColumn, dtype: np.dtype) -> np.ndarray:
    return from_binary(packed)[0].view(dtype)


def _deduplicate_links(
    doc_ids: np.ndarray, source_ids: np.ndarray, blocks: np.ndarray
) -> pa.Table:
    links = pa.table([doc_ids, source_ids, blocks], _PACKED_LINK_DTYPE.names)
    return links.group_by(links.column_names, use_threads=False).aggregate([])


def _link_duplicates(
    fingerprints: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate fingerprints, and links to the blocks where they first occur."""
    member_idx, offsets = find_duplicate_groups(fingerprints)
    group_sizes = np.diff(offsets)
    is_first = np.ones(len(member_idx), bool)
    for key in (doc_ids[member_idx], blocks[member_idx], member_idx):
        group_min = np.minimum.reduceat(
            np.where(is_first, key, np.iinfo(key.dtype).max), offsets[:-1]
        )
        is_first &= key == np.repeat(group_min, group_sizes)
    duplicate_idx = member_idx[~is_first]
    first_idx = np.repeat(member_idx[is_first], group_sizes - 1)
    unique_links = _deduplicate_links(
        doc_ids[duplicate_idx], doc_ids[first_idx], blocks[first_idx]
    )
    links = np.empty(len(unique_links), _PACKED_LINK_DTYPE)
    for name in _PACKED_LINK_DTYPE.names:
        links[name] = to_numpy(unique_links[name])
    return duplicate_idx, links


def _gather_reference_blocks(
    texts: DataFrame, links: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Collect each document's linked blocks. A document with only self-links gets an empty list."""
    required_blocks = (
        links.filter(col("source_id") != col("doc_id"))
        .groupBy("source_id")
        .agg(collect_set("block").alias("blocks"))
    )
    # Required blocks and references grow with the corpus, so neither is ever broadcast.
    sources = texts.toDF("source_id", "text").join(
        required_blocks.hint("merge"), "source_id"
    )

    def extract_block(block: Column) -> Column:
        words = F.slice("words", block * block_words + 1, block_words + window - 1)
        return struct(
            block.alias("block"), array_join(words, " ").cast("binary").alias("text")
        )

    sources = evaluate_once(sources, "words", columns.words("text"))
    blocks = sources.select("source_id", inline(transform("blocks", extract_block)))
    passage = struct("source_id", (col("block") * block_words).alias("start"), "text")
    cross_doc_passage = when(col("source_id") != col("doc_id"), passage)
    linked_blocks = links.join(blocks, ["source_id", "block"], "left")
    return linked_blocks.groupBy("doc_id").agg(
        sort_array(collect_list(cross_doc_passage)).alias("reference")
    )


def _parse(window: int, doc_id_col: str, text_col: str, reference_col: str) -> Column:
    """Factorize and deduplicate each row. The result's ``text`` is null if the reference is null."""
    factors_type = pa.list_(pa.struct([(name, pa.int64()) for name in Factor._fields]))

    @arrow_udf(_PARSE_SCHEMA)
    def parse(doc_ids: pa.Array, texts: pa.Array, references: pa.Array) -> pa.Array:
        n_words = np.concatenate([words.counts for words in Words.in_pieces(texts)])
        n_removed = np.zeros_like(n_words)
        texts, deduped_texts, factors = (
            texts.cast(pa.binary()),
            [None] * len(texts),
            [[]] * len(texts),
        )
        for row in np.flatnonzero(to_numpy(references.is_valid())):
            document = Passage(doc_ids[row].as_py(), 0, texts[row].as_py())
            blocks = [Passage(**block) for block in references[row].as_py()]
            factors[row] = factorize(document, blocks, window)
            deduped_texts[row], n_removed[row] = _remove_factors(
                document.text, factors[row]
            )
        deduped_texts = pa.array(deduped_texts, pa.binary()).view(pa.string())
        return pa.StructArray.from_arrays(
            [deduped_texts, n_words, n_removed, pa.array(factors, factors_type)],
            ["text", "n_words", "n_removed", "factors"],
        )

    return parse(doc_id_col, text_col, reference_col)


def factorize(document: Passage, reference: list[Passage], window: int) -> list[Factor]:
    """Greedily find factors of at least ``window`` words that match ``reference`` or earlier text.

    A factor extends for as long as it matches its source. Windows that cross its end may match a
    different source, so parsing resumes at the first such window, and factors can overlap.
    """
    passages = [*reference, document]
    codes, passage_starts = _encode_words([passage.text for passage in passages])
    member_idx, offsets = find_duplicate_groups(
        compute_ngram_fingerprints(mix64(codes), window)
    )
    source_positions = np.arange(len(codes))
    source_positions[member_idx] = np.repeat(member_idx[offsets[:-1]], np.diff(offsets))
    duplicate_starts = np.flatnonzero(
        source_positions < np.arange(len(source_positions))
    )

    factors, position = [], passage_starts[-1]
    while (next_idx := duplicate_starts.searchsorted(position)) < len(duplicate_starts):
        start = int(duplicate_starts[next_idx])
        source_position = int(source_positions[start])
        length = _common_prefix_length(codes[start:], codes[source_position:])
        if length >= window:
            passage_idx = bisect_right(passage_starts, source_position) - 1
            source_id, word_offset, _ = passages[passage_idx]
            source_start = word_offset + source_position - passage_starts[passage_idx]
            factors.append(
                Factor(start - passage_starts[-1], length, source_id, source_start)
            )
        position = start + max(length - window + 1, 1)
    return factors


def _encode_words(texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """Dictionary-encode the words of ``texts``, returning the codes and each text's start offset.

    Each text ends with a unique sentinel, so no factor can cross a text boundary.
    """
    terminated_texts = [text + b" | " for text in texts]
    data = np.frombuffer(b"".join(terminated_texts), np.uint8)
    word_boundaries = find_word_boundaries(data)
    words_and_separators = to_binary(data, word_boundaries.ravel("F"))
    codes = to_numpy(words_and_separators.dictionary_encode().indices)[::2].astype(
        np.uint64
    )
    text_offsets = word_boundaries[0].searchsorted(
        lengths_to_offsets([len(text) for text in terminated_texts])
    )
    codes += len(texts)
    codes[text_offsets[1:] - 1] = np.arange(len(texts))
    return codes, text_offsets[:-1].tolist()


def _common_prefix_length(target: np.ndarray, source: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    scan_length = 64
    while not (
        mismatches := target[:scan_length] != source[: len(target)][:scan_length]
    ).any():
        scan_length *= 4
    return int(mismatches.argmax())


def _remove_factors(text: bytes, factors: list[Factor]) -> tuple[bytes, int]:
    """Return ``text`` without ``factors`` or their trailing whitespace, and the removed word count."""
    word_starts = np.append(
        find_word_boundaries(np.frombuffer(text, np.uint8))[0], len(text)
    )
    segments = []
    n_removed = 0
    next_word = 0
    next_byte = 0
    for factor in factors:
        first_word = max(factor.start, next_word)
        next_word = factor.start + factor.length
        segments.append(text[next_byte : word_starts[first_word]])
        n_removed = n_removed + next_word - first_word
        next_byte = word_starts[next_word]
    return b"".join([*segments, text[next_byte:]]), n_removed
