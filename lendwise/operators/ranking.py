"""Ranking over a whole table without a single-task window.

``rank() OVER (ORDER BY v)`` with no partition sends every row to one task.
Here a rank is computed as "1 plus the weight of all better values":

1. rows are grouped by value (partial aggregation on the map side), which
   leaves one row per distinct value;
2. the distinct values are cut into at most ``buckets`` value ranges at
   approximate quantiles, taken from a one-row aggregate; each value finds
   its range by a binary search over the borders;
3. the total weight of every range is summed; the ranges form a table of
   at most ``buckets`` rows, whose running sum fits one small task;
4. inside each range a window adds the weight of the better values of the
   same range.

Only step 3 is global and its input is bounded by ``buckets``; the other
steps are spread over all tasks. Ranks are exact: quantiles only choose
the range borders, and equal values always share a range.

When the ranked value has a small domain (``bounded=True``), step 1's
table is ranked in one task directly. That holds for a count of rows (the
distinct counts c1 < c2 < ... sum to at most the row count, so there are at
most ``sqrt(2 * rows)`` of them: 1.4 million for a trillion rows) and for a
number of days within the data's calendar span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 512


def _count_below(borders: Column, n: int, value: Column) -> Column:
    """Number of entries of the ascending array ``borders`` (length ``n``) below ``value``.

    A binary search written as a fold over ``ceil(log2(n + 1))`` steps.
    """
    steps = max(1, math.ceil(math.log2(n + 1)))
    init = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        go_right = (lo < hi) & (F.element_at(borders, mid + 1) < value)
        go_left = (lo < hi) & ~go_right
        return F.struct(F.when(go_right, mid + 1).otherwise(lo).alias("lo"),
                        F.when(go_left, mid).otherwise(hi).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def value_ranks(df: DataFrame, value: str, descending: bool = True, dense: bool = False,
                buckets: int = DEFAULT_BUCKETS, bounded: bool = False) -> DataFrame:
    """Distinct values of ``value`` with their rank, as columns (value, ``_rank``).

    ``dense=False`` gives ``rank()``: 1 plus the number of rows with a
    better value. ``dense=True`` gives ``dense_rank()``: 1 plus the number
    of distinct better values. NULL ranks after every other value.
    ``bounded=True`` asserts that ``value`` has a small domain (see module).
    The value table is read four times (borders, range totals, ranks, NULL
    rank), so ``df`` should be a stored table or a cheap plan over one.
    """
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    if dense:
        counted = counted.withColumn("_w", F.lit(1).cast("bigint"))
    present = counted.where(F.col(value).isNotNull())
    v = F.col(value)
    value_order = v.desc() if descending else v.asc()
    if bounded:
        before = Window.orderBy(value_order).rowsBetween(Window.unboundedPreceding, -1)
        ranked = present.select(value, (F.lit(1) + F.coalesce(F.sum("_w").over(before), F.lit(0)))
                                .cast("bigint").alias("_rank"))
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        # One array of bucket - 1 borders, computed once and shipped to every task.
        borders = present.agg(F.percentile_approx(v, fractions, 10 * buckets)).scalar()
        placed = (present.withColumn("_borders", borders)
                  .withColumn("_bucket", _count_below(F.col("_borders"), len(fractions), v))
                  .drop("_borders"))
        bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
        totals = (placed.groupBy("_bucket").agg(F.sum("_w").alias("_bw"))
                  .withColumn("_before", F.coalesce(
                      F.sum("_bw").over(Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)))
                  .drop("_bw"))
        inside = Window.partitionBy("_bucket").orderBy(value_order).rowsBetween(Window.unboundedPreceding, -1)
        ranked = (placed.join(F.broadcast(totals), "_bucket")
                  .withColumn("_rank", (F.lit(1) + F.col("_before")
                                        + F.coalesce(F.sum("_w").over(inside), F.lit(0))).cast("bigint"))
                  .select(value, "_rank"))
    ranked_rows = present.agg(F.coalesce(F.sum("_w"), F.lit(0))).scalar()
    nulls = counted.where(F.col(value).isNull()).select(value, (ranked_rows + 1).cast("bigint").alias("_rank"))
    return ranked.unionByName(nulls)


def with_rank(df: DataFrame, value: str, rank_col: str, descending: bool = True, dense: bool = False,
              buckets: int = DEFAULT_BUCKETS, bounded: bool = False) -> DataFrame:
    """``df`` with ``rank_col`` holding the (dense) rank of ``value`` over all rows.

    The value table is joined back null-safely; it has one row per
    distinct value, and adaptive execution broadcasts it when its measured
    size is small. For an unbounded value ``df`` is stored once first,
    since both the rank table and the join back read it.
    """
    if not bounded:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    ranks = value_ranks(df, value, descending, dense, buckets, bounded).withColumnRenamed(value, "_rank_value")
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "inner")
    return joined.drop("_rank_value").withColumnRenamed("_rank", rank_col)
