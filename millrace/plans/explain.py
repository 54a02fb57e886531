"""Inspect physical plans programmatically by parsing ``explain()`` output."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_nodes(df: DataFrame) -> list[str]:
    """Return the physical operator names, such as ``Exchange`` for a shuffle."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scan_details(df: DataFrame, attribute: str) -> list[str]:
    """Return an attribute of each scan: ``PushedFilters``, ``PartitionFilters`` or ``ReadSchema``."""
    return re.findall(rf"^{attribute}: (.*)$", get_physical_plan(df), re.MULTILINE)
