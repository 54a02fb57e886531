"""Splitting and normalising text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    instr,
    left,
    lit,
    lower,
    regexp_extract_all,
    split,
    substr,
    when,
)

WORD_PATTERN = r"[^ \t\n\r\f]+"
ASCII_WHITE_SPACE = " \t\n\r\f\v"


def words(text: Column) -> Column:
    """The runs of characters between spaces, tabs and line or page breaks. None is empty."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lines(text: Column) -> Column:
    """``text`` split at every line feed and carriage return."""
    return split(text, r"[\n\r]")


def strip(text: Column) -> Column:
    """``text`` without ASCII white space at either end. ``trim`` removes only spaces."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def lower_case(text: Column) -> Column:
    """``text`` in lower case by Unicode's default rules, whatever the executors' locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """The text before and after the first ``separator``. Both are null if there is none."""
    position = instr(text, separator)
    return (
        when(position > 0, left(text, position - 1)),
        when(position > 0, substr(text, position + len(separator))),
    )
