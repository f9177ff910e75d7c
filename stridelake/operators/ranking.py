"""Row numbers within a group that stay spread when one group is very large.

``row_number().over(Window.partitionBy(group).orderBy(...))`` sorts each group in
one task. That is fine for bounded groups (an athlete's days, a top-k with a
group limit), but a full numbering of a group that can hold a large share of
the rows needs the sort split across tasks:

1. Range-partition on (group, order, tiebreaker). The tiebreaker is a hash of
   the row plus a copy number (identical rows are counted by a map-side
   aggregate and numbered 1..n), so every row has a distinct key that a
   recomputed task reproduces exactly. The partitioner cuts on the whole key,
   so one group, even a block of identical rows, spans many partitions, each a
   contiguous slice of the global order.
2. Record each row's partition and position inside its sorted partition, and
   checkpoint, so that every later use sees the same partitions.
3. Count rows per (partition, group): a small table. A running sum over it,
   per group in partition order, gives the rows of the group that precede each
   partition.
4. Join that offset back; row number = offset + position - first position of
   the group in the partition + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def row_number_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "row_number",
                      unique: bool = False) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... per ``group`` value in ``order``.

    With ``unique``, ``order`` is known to tell a group's rows apart, and copies are not counted.

    Rows that tie on ``order`` get distinct numbers in an unspecified order, as
    with ``row_number()``. Columns must be groupable (no maps). Needs a
    checkpoint directory (``spark.checkpoint.dir``).
    """
    cols = df.columns
    copies = df.withColumn("_n", F.lit(1).cast("bigint")) if unique else df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    keyed = copies.select(*cols, F.xxhash64(*cols).alias("_h"),
                          F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_copy"))
    sort_key = [F.col(group).asc_nulls_first(), *order, F.col("_h").asc(), F.col("_copy").asc()]
    ranked = (keyed.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
              .checkpoint(eager=True))
    counts = ranked.groupBy(F.col("_part").alias("_p"), F.col(group).alias("_g")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", "_g", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = ranked.join(offsets, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")), "inner")
    number = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return joined.select(*cols, number.alias(name))
