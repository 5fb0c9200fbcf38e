"""Ordering helpers that never put a whole group, or the whole table, in one task.

* ``top_k_per_group`` keeps the first k rows of each group. Spark cuts each
  partition to k rows per group before the shuffle
  (``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 unless set), so a
  group of any size reaches its task as a small remainder.
* ``global_positions`` numbers all rows 1..n in a total order. The table is
  range-partitioned and sorted within partitions; each row's position is its
  partition's offset plus its index inside the partition. Only one count per
  partition reaches the driver.
* ``mean_ranks`` ranks the distinct values of each group in the same way; rows with equal values share a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens import session

Order = Sequence[tuple[str, bool]]  # (column, ascending)


def _order_columns(order: Order) -> list[Column]:
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Order, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must be a total order), numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*_order_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: Order, position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number every row 1..n by ``order`` (a total order) without a single-partition window."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order)
    ordered = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols) \
        .withColumn("__pid", F.spark_partition_id()) \
        .withColumn("__mid", F.monotonically_increasing_id())
    ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["__pid"]: r["n"] for r in ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return ordered.withColumn(position_col, F.lit(None).cast("long")).drop("__pid", "__mid")
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("__pid") + 1)
    local_index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return ordered.withColumn(position_col, offset + local_index + F.lit(1)).drop("__pid", "__mid")


def mean_ranks(df: DataFrame, group_cols: Sequence[str], value: str, rank_col: str) -> DataFrame:
    """The distinct values of each group with the mean rank of their rows: ``group_cols``, ``value`` and ``rank_col``.

    Ranks run on from one group to the next, so only their differences within a group mean something.
    """
    order = [*group_cols, value]
    counts = df.groupBy(*order).agg(F.count(F.lit(1)).alias("rows"))
    counts = session.cut_lineage(counts.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    parts = counts.groupBy("part").agg(F.sum("rows").alias("n"))  # one row per partition
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("ahead"))
    inside = F.coalesce(F.sum("rows").over(before.partitionBy("part").orderBy(*order)), F.lit(0))
    return counts.withColumn("inside", inside).join(F.broadcast(offsets), "part") \
        .select(*order, (F.col("ahead") + F.col("inside") + (F.col("rows") + 1) / 2).alias(rank_col))
