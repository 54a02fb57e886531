"""Test the quality rules against a pure Python reference and on clearly low-quality texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from millrace.llm.quality import BASE_METRICS, jensen_shannon_distance, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    uses_python_workers,
    split_words,
)
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
STOPWORDS_BY_LANG = {
    "en": "the of and to in".split(),
    "de": "der die und das mit".split(),
}


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_text(lang: str, count: int, seed: int) -> str:
    """Generate synthetic text in which about half of the words are ``lang`` stopwords."""
    rng = random.Random(seed)
    rare_words = ("".join(rng.choices("abcdefghé", k=7)) for _ in range(count))
    return " ".join(
        rng.choice(STOPWORDS_BY_LANG[lang]) if rng.random() < 0.5 else word
        for word in rare_words
    )


def test_base_metrics_match_reference_implementation(frame):
    repeated = generate_words(9, seed=1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\n \na \n#b|<>\na",
        " ".join(["same"] * 8),
        " ".join(["same"] * 9),
        " ".join(repeated + generate_words(42, seed=2) + repeated),
        " ".join(repeated + generate_words(41, seed=2) + repeated),
        " ".join(generate_words(50_000, seed=3, vocabulary=5)),
        *("\n".join(generate_words(60, seed, vocabulary=2)) for seed in range(10)),
    ]
    rows = [(i, text, None, "x", 1) for i, text in enumerate(texts)]
    rows += [rows[9], (None, "no id", "en", None, None)]
    result = evaluate_quality(frame(f"{DOCS_SCHEMA}, words string, kept int", *rows))
    expected = [(row[0], *expected_base_metrics(row[1])) for row in rows]
    assert_rows(result.select("doc_id", *BASE_METRICS, "base_failed"), expected)
    assert result.filter("base_failed AND kept OR kept IS NULL").isEmpty()
    assert not uses_python_workers(result)


def test_rejects_language_outliers_unless_exempt(frame):
    trusted = [
        (i, generate_text(lang, 300, i), lang)
        for i in range(12)
        for lang in STOPWORDS_BY_LANG
    ]
    english = generate_text("en", 300, seed=50)
    cases = [
        (english, "en", True),
        (generate_text("en", 21, seed=51), "en", True),
        (english.upper(), "en", False),
        (english.replace(" ", " ### "), "en", False),
        (english, "de", False),
        (generate_text("en", 30, seed=52), "de", True),
        (english, None, True),
        (english, "unheard of", True),
        (english.upper(), None, False),
    ]
    docs = frame(
        DOCS_SCHEMA, *((i, text, lang) for i, (text, lang, _) in enumerate(cases))
    )
    result = evaluate_quality(docs, trusted=frame(DOCS_SCHEMA, *trusted))
    assert_rows(
        result.select("doc_id", "kept"), [(i, case[2]) for i, case in enumerate(cases)]
    )


def test_jensen_shannon_distance(frame):
    pairs = [([1, 1], [5, 5]), ([3, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = frame("p array<int>, q array<int>", *pairs).select(
        jensen_shannon_distance(col("p"), col("q"))
    )
    partial_overlap = pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3)))
    assert [row[0] for row in distances.collect()] == [0.0, 1.0, partial_overlap, None]


def test_empty_input_produces_no_quality_results(frame):
    assert evaluate_quality(frame(DOCS_SCHEMA)).isEmpty()
