"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_serial(df: DataFrame, name: str, offset: int = 0) -> DataFrame:
    """Add a unique BIGINT key without a shuffle (partition index in the high bits, row position in the low ones).

    Values are unique within one computation but not dense; ``offset`` keeps new keys clear of existing ones.
    A task that runs again may number its rows differently after a shuffle. Assign keys either directly on the scan of a
    table, whose order is fixed, or in the stage that writes the rows, as ``write_partitioned`` does.
    """
    return df.withColumn(name, F.monotonically_increasing_id() + F.lit(int(offset)))
