"""Schema registry for the Avro writer schemas of framed messages."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Limit the number of schemas because they are embedded in the query plan.
MAX_SCHEMAS = 10_000
