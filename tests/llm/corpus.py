"""Synthetic texts and helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame

from millrace.plans.explain import get_plan_nodes

DOCS_SCHEMA = "doc_id bigint, text string"

# Texts that tokenizers and splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  padded  with\tspace \n",
    "no break em\x85next\x1cfile",
    "﻿mark\x00nul 😀 梦 é \U0010ffff",
    "x" * 5_000,
]


def generate_words(count: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    """Generate ``count`` random words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the query plan of ``df`` sends rows to Python workers."""
    return any(
        marker in node
        for node in get_plan_nodes(df)
        for marker in ("Python", "Arrow", "Pandas")
    )
