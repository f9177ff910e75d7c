"""Samples of a bounded size from tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, by: list[str], size: int) -> DataFrame:
    """The ``size`` rows with the smallest hashes of the columns ``by``, the same in every run.

    A bound that about twice as many rows pass is taken from the number of rows, so that
    what meets in one task does not grow with the table's partitions.
    """
    share, hashed = 2 * size / max(rows.count(), 1), F.xxhash64(*by)
    few = rows if share >= 1 else rows.where(hashed < F.lit(int((share - 0.5) * 2**64)))
    return few.orderBy(hashed, *by).limit(size)
