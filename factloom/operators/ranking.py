"""Ranks and top-n within groups that stay exact when one group holds a third of the rows.

A plain ``row_number().over(Window.partitionBy(g))`` sends each group to one task.
``rank_within`` instead range-partitions on (group, order): a hot group spreads
over many partitions, each partition numbers its rows locally, and a small table
of per-partition counts gives every partition its offset inside each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.operators.joins import small_side
from factloom.session import checkpoint_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                name: str = "rank", start: int | Column = 0) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position of each row inside its group.

    ``order_cols`` must order the rows of a group without ties (include a key).
    With no ``group_cols`` the rank is global, still without a single-task window.
    """
    group = list(group_cols)
    checkpoint_dir(df.sparkSession)
    # One stored copy gives both the counts and the result: sorted anew, rows could fall into
    # other partitions.
    ordered = df.orderBy(*_cols(group), *_cols(order_cols)) \
        .withColumn("_part", F.spark_partition_id()) \
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    counts = (ordered.groupBy("_part", *group)
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = small_side(offsets.select("_part", *group, "_first", "_before"))
    joined = ordered.join(offsets, ["_part", *group], "inner")
    start_col = start if isinstance(start, Column) else F.lit(start)
    rank = start_col + F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return joined.withColumn(name, rank).drop("_part", "_row", "_first", "_before")
