"""Chat template for formatting conversations as text and parsing them back.

A turn is ``<|role|>``, a line feed, its text, ``</s>`` and a line feed. A control string inside
a role or text is escaped by inserting a backslash after its first character, in addition to any
already there. Escaping is reversible and leaves all other text unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# The template's own markers, and those that common tokenizers read as control tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def _build_control_pattern(suffix: str) -> str:
    """Build a regex matching a control string's first character (group 1), then ``suffix``."""
    alternatives = (
        rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return f"({'|'.join(alternatives)}){suffix}"


def escape(text: Column) -> Column:
    """Escape every control string in ``text``."""
    return regexp_replace(text, _build_control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, _build_control_pattern(r"\\"), "$1")


def header(role: Column) -> Column:
    """Build the role header that precedes a turn's text."""
    return concat(lit(ROLE_OPEN), escape(role), lit(ROLE_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = split(
            substr(raw_turn, lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each of the ``loss_spans``."""
    return transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
