"""Exact ranks inside a few very large groups, computed in parallel.

A sorted set in the store may hold almost every row (the ``Customer`` set
does), and its members mostly share one score, so neither the key nor the
order value can split it.  ``rank_in_groups`` uses a global sort instead:

1. ``orderBy(keys, order)`` range-partitions rows into balanced, contiguous
   slices (Spark samples the data to choose the bounds) and sorts each slice;
2. each row is tagged with its slice and an id that grows along the slice;
   the tagged rows are checkpointed so every later step sees the same slices;
3. a summary per ``(key, slice)`` holds the row count and the first id - at
   most one row per key plus one per slice boundary;
4. a window over the summary sums the counts of earlier slices of the same
   key, and the rank is that sum plus the row's distance from the slice's
   first id.

No task ever holds more than one slice, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fallwatch.session import checkpoint_root


def rank_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   out: str = "rank") -> DataFrame:
    """Adds the 1-based position of each row in its group, by ``order``.

    ``order`` must make rows unique within a group for the rank to be
    deterministic (for example ``score, member``).  Equals ``row_number()`` over
    ``partitionBy(keys).orderBy(order)``.  Key columns must not be null.
    """
    checkpoint_root(df.sparkSession)
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.orderBy(*[F.col(k) for k in keys], *order_cols)
              .withColumn("_rk_slice", F.spark_partition_id())
              .withColumn("_rk_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    summary = tagged.groupBy(*keys, "_rk_slice").agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_id").alias("_rk_first"))
    earlier = (Window.partitionBy(*keys).orderBy("_rk_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, "_rk_slice", "_rk_first",
                             F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0)).alias("_rk_before"))
    joined = tagged.join(summary, [*keys, "_rk_slice"])
    rank = F.col("_rk_before") + (F.col("_rk_id") - F.col("_rk_first")) + F.lit(1)
    return joined.select(*df.columns, rank.cast("long").alias(out))
