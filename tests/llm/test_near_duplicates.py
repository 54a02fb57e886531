"""Test near-duplicate classes against brute-force pairwise weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from millrace.llm.components import connected_components
from millrace.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from millrace.llm.weighted_minhash import (
    SimilarityConfig,
    profiles,
    draw_weighted_samples,
)
from millrace.plans.explain import get_plan_nodes
from millrace.workspace import intermediates
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, split_words
from tests.support import assert_rows, largest_partition_share


def expected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_duplicate_classes(texts: dict[int, str | None]) -> dict[int, int]:
    shingle_counts = {
        text: Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for text in set(texts.values())
        if (words := split_words(text))
    }
    doc_freqs = Counter(
        shingle for shingles in shingle_counts.values() for shingle in shingles
    )

    def idf(doc_freq: int) -> float:
        return 1 + math.log((1 + len(shingle_counts)) / (1 + doc_freq))

    weights = {
        doc_id: {
            s: n * max(idf(doc_freqs[s]), idf(1) / 2)
            for s, n in shingle_counts[text].items()
        }
        for doc_id, text in texts.items()
        if text in shingle_counts
    }
    totals = {
        doc_id: sum(doc_weights.values()) for doc_id, doc_weights in weights.items()
    }

    def is_similar(a: int, b: int) -> bool:
        shared_shingles = weights[a].keys() & weights[b].keys()
        intersection = sum(min(weights[a][s], weights[b][s]) for s in shared_shingles)
        return intersection >= 0.8 * (totals[a] + totals[b] - intersection)

    return expected_components(
        texts, (p for p in combinations(weights, 2) if is_similar(*p))
    )


def make_varied_corpus() -> dict[int, str | None]:
    """Build a corpus with a large cluster of edits, chained overlaps, boilerplate and long copies."""
    rng = random.Random(5)
    original = generate_words(200, seed=1)
    stream = generate_words(400, seed=2)
    variants = [original] * 20
    for _ in range(90):
        edited = set(rng.sample(range(0, 200, 8), rng.randrange(1, 9)))
        variants.append(
            [f"edit{i}" if i in edited else word for i, word in enumerate(original)]
        )
    variants += [stream[start : start + 150] for start in range(0, 250, 10)]
    variants += [
        generate_words(60, seed=3) + generate_words(40, seed=100 + i) for i in range(20)
    ]
    variants += [
        generate_words(30_000, seed=4),
        generate_words(29_000, seed=4),
        ["a", "b"] * 50,
        ["a", "b"] * 20,
    ]
    texts = [
        *map(" ".join, variants),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one ",
        "\n".join(original),
    ]
    return dict(zip(rng.sample(range(-50, 5_000), len(texts)), texts))


@pytest.mark.parametrize("block_shingles", [1_000_000, 4_000])
def test_duplicate_classes_match_brute_force(frame, block_shingles):
    texts = make_varied_corpus()
    classes = duplicate_classes(
        frame(DOCS_SCHEMA, *texts.items()), block_shingles=block_shingles
    )
    assert_rows(classes, list(brute_force_duplicate_classes(texts).items()))


def test_keeps_one_row_per_class_and_preserves_columns(frame):
    text = " ".join(generate_words(100, seed=1))
    rows = [
        (1, text, "a", 7),
        (3, None, None, 7),
        (4, None, "c", 7),
        (None, text, "d", None),
    ]
    duplicates = [rows[0], (2, text + " more", "b", 7)]
    docs = frame(
        "doc_id bigint, text string, class_id string, place int", *rows, *duplicates
    )
    assert_rows(drop_near_duplicates(docs), rows)


def test_null_and_duplicate_ids_do_not_cause_partition_skew(spark):
    doc_id = when(col("id") % 2 == 0, 7).alias("doc_id")
    deduped = drop_near_duplicates(
        spark.range(0, 600, 1, 6).select(doc_id, lit("a").alias("text"))
    )
    nodes = get_plan_nodes(deduped)
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")
    assert_rows(deduped, [(7, "a"), *[(None, "a")] * 300])
    assert largest_partition_share(deduped) < 0.2


def test_empty_input_produces_no_classes(frame):
    assert duplicate_classes(frame(DOCS_SCHEMA)).isEmpty()


def test_shingles_texts_and_frequencies_are_each_shuffled_once(frame):
    texts = frame(f"{DOCS_SCHEMA}, pack int", (1, "a", 0), (2, "b", 1))
    assert (
        get_plan_nodes(profiles(texts, 5, SimilarityConfig(), lambda df: df)).count(
            "Exchange"
        )
        == 3
    )


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    shingles = rng.integers(-(2**63), 2**63, 300)
    weights_a, weights_b = rng.uniform(1, 20, (2, 300)).astype(np.float32)
    matches = draw_weighted_samples(shingles, weights_a, 8192) == draw_weighted_samples(
        shingles, weights_b, 8192
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.02)


def test_connected_components_handles_long_path_and_star_graphs(spark, frame):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 901),
    ]
    roots = expected_components({node for edge in edges for node in edge}, edges)
    with intermediates(spark, "test") as materialize:
        components = connected_components(
            frame("a bigint, b bigint", *edges), materialize
        )
        assert_rows(
            components, [(node, root) for node, root in roots.items() if node != root]
        )
