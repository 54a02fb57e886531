"""Test substring deduplication against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.fingerprints import (
    GOLDEN_RATIO_64,
    Words,
    find_duplicate_groups,
    compute_ngram_fingerprints,
    mix64,
)
from millrace.llm.substrings import Factor, Passage, factorize, deduplicate_substrings
from millrace.session import overridden
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, split_words
from tests.support import assert_rows, finished_stages


def expected_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, retained = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return retained


@pytest.mark.parametrize(
    ("window", "block_words", "vocabulary"), [(20, 256, 2), (5, 3, 5)]
)
def test_substring_deduplication_matches_brute_force(
    frame, window, block_words, vocabulary
):
    rng = random.Random(1)
    passage = generate_words(600, seed=1)
    texts = dict(enumerate(EDGE_CASE_TEXTS, start=-4))
    for doc_id in rng.sample(range(10, 10_000), 90):
        start = rng.randrange(550)
        excerpt = passage[start : start + rng.choice([19, 20, 21, 300])]
        texts[doc_id] = " ".join(
            generate_words(70, doc_id, vocabulary)
            + excerpt
            + generate_words(9, -doc_id)
        )
    texts[2**62] = "\n".join(
        generate_words(60_000, seed=2) * 2 + passage + ["again"] * 50
    )

    result = deduplicate_substrings(
        frame(DOCS_SCHEMA, *texts.items()), window, block_words
    ).collect()

    assert {
        row.doc_id: split_words(row.text) for row in result
    } == expected_retained_words(texts, window)
    for row in result:
        words = split_words(texts[row.doc_id])
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(split_words(row.text)),
        )
        for start, length, source_id, source_start in row.factors:
            assert length >= window and (source_id, source_start) < (row.doc_id, start)
            assert (
                words[start:][:length]
                == split_words(texts[source_id])[source_start:][:length]
            )


def test_finds_window_spanning_factor_boundary():
    reference = [Passage(1, 0, b"a b c d"), Passage(2, 10, b"x c d e")]
    assert factorize(Passage(3, 0, b"a b c d e f"), reference, 3) == [
        Factor(0, 4, 1, 0),
        Factor(2, 3, 2, 11),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    docs = frame(
        "doc_id bigint, text string, row string, parse int, n_words string",
        (1, "a b c", "x", 1, "old"),
        (1, "a b c", "x", 1, "old"),
        (2, " keep\tthis\na b c and  that ", None, None, None),
        (None, "a b c", "y", 2, "old"),
        (3, None, "z", 3, "old"),
    )
    assert_rows(
        deduplicate_substrings(docs, window=3).drop("factors"),
        [
            (1, "a b c", "x", 1, 3, 0),
            (1, "a b c", "x", 1, 3, 0),
            (2, " keep\tthis\nand  that ", None, None, 7, 3),
            (None, "a b c", "y", 2, 3, 0),
            (3, None, "z", 3, 0, 0),
        ],
    )


def test_empty_input_produces_empty_output(frame):
    assert deduplicate_substrings(frame(DOCS_SCHEMA)).isEmpty()


def test_shuffle_records_grow_at_most_linearly_with_index_buckets(
    spark, frame, tmp_path
):
    texts = [" ".join(generate_words(200, seed)) for seed in range(300)]
    for first_id in (0, len(texts)):
        frame(DOCS_SCHEMA, *enumerate(texts, first_id)).coalesce(1).write.parquet(
            str(tmp_path), "append"
        )

    def count_shuffle_records(n_buckets: int) -> int:
        conf = {"spark.sql.shuffle.partitions": str(n_buckets)}
        with overridden(spark, conf), finished_stages(spark) as stages:
            result = deduplicate_substrings(spark.read.parquet(str(tmp_path))).select(
                "doc_id", "n_removed"
            )
            assert_rows(
                result, [(doc_id, 200 * (doc_id >= 300)) for doc_id in range(600)]
            )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert count_shuffle_records(160) < 4 * count_shuffle_records(40)


def test_factors_do_not_cross_passage_boundaries():
    reference = [Passage(1, 0, b"a b |"), Passage(2, 0, b""), Passage(3, 0, b"| c d")]
    assert factorize(Passage(4, 0, b" a b | | | | c d"), reference, 3) == [
        Factor(0, 3, 1, 0),
        Factor(3, 3, 4, 2),
        Factor(5, 3, 3, 0),
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.integers(-4, 4) | st.sampled_from([-(2**63), 2**40, 2**63 - 1]), max_size=40
    )
)
def test_duplicate_fingerprint_groups_match_brute_force(values):
    positions, offsets = find_duplicate_groups(np.array(values, np.int64))
    actual = [positions[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    groups = [
        [pos for pos, v in enumerate(values) if v == value] for value in set(values)
    ]
    assert sorted(actual) == sorted(group for group in groups if len(group) > 1)


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=40), st.integers(0, 23))
def test_ngram_fingerprints_match_polynomial_hash(values, width):
    ngrams = [values[start : start + width] for start in range(len(values) - width + 1)]
    sums = [
        sum(v * int(GOLDEN_RATIO_64) ** i for i, v in enumerate(ngram[::-1])) % 2**64
        for ngram in ngrams
    ]
    actual = compute_ngram_fingerprints(np.array(values, np.uint64), width)
    assert actual.tolist() == mix64(np.array(sums, np.uint64)).tolist()


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=60), min_size=1, max_size=6))
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    fingerprints = tokenized.fingerprints().tolist()
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, fingerprints))) == len(set(words)) == len(set(fingerprints))
    )
