"""Ranking, top-k and ordered-neighbour operators.

Spark evaluates a window partition in one task, so a window partitioned by a
key that holds a large share of the rows (one region, one long-running daily
series) does not scale out.  The operators here avoid that where a group can
be large:

* ``top_k`` is a sort-and-limit, planned as ``TakeOrderedAndProject``: every
  partition keeps its own best ``k`` rows before anything moves.
* ``top_k_per_group`` is ``row_number() <= k``; Spark inserts a
  ``WindowGroupLimit`` before the shuffle, so at most ``k`` rows per group
  leave each map task.
* ``first_per_group`` picks one row per group with a ``min`` over a struct,
  an ordinary aggregate with map-side partial aggregation.
* ``positions`` numbers the rows of a whole DataFrame in a total order with a
  range-partitioned sort, so a large group spans many tasks.  ``previous_in_order``
  and ``ntile_in_groups`` build lag and equal-count buckets on top of it
  with equi-joins instead of windows.
* ``rank_by_counts`` ranks rows with gaps from per-value counts, so only one
  row per (group, value) goes through a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlens.session import checkpoint_folder

# Spark's monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, k: int, order: Sequence) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order for stable results)."""
    return df.orderBy(*_cols(order)).limit(int(k))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= int(k))
    return out if rank_col else out.drop(name)


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per group: the row whose ``order`` tuple is smallest.

    ``order`` entries must be ascending expressions (negate numbers to sort
    descending).  The pick is a plain aggregate, so a group of any size is
    combined map-side before the shuffle.
    """
    key = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*group).agg(F.min(key).alias("_best"))
    return best.select(*group, *[F.col(f"_best.{c}").alias(c) for c in keep])


def positions(df: DataFrame, order: Sequence, name: str = "_pos") -> DataFrame:
    """Add the 1-based position of each row in ``order`` over the whole DataFrame.

    ``order`` must be a total order.  The rows are range-partitioned and
    sorted, tagged with their partition and place in it, and checkpointed to
    the session's checkpoint folder so the tags stay fixed; partition sizes
    (one row per partition) give each partition's offset.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    tagged = (
        df.orderBy(*_cols(order))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data: bounded by the partition count.
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + within + F.lit(1))
        .drop("_part", "_mid", "_offset")
    )


def previous_in_order(
    df: DataFrame, group: Sequence[str], order: Sequence, values: Sequence[str], prefix: str = "previous_"
) -> DataFrame:
    """Add, for each row, ``values`` of the row before it in its group.

    Equivalent to ``lag`` over ``Window.partitionBy(group).orderBy(order)``;
    ``order`` must make the order within a group total.  Columns are NULL for
    the first row of a group.
    """
    numbered = positions(df, [*group, *order], "_pos")
    prev = numbered.select(
        (F.col("_pos") + F.lit(1)).alias("_pos"),
        *[F.col(g).alias(f"_g_{g}") for g in group],
        *[F.col(v).alias(f"{prefix}{v}") for v in values],
    )
    joined = numbered.join(prev, "_pos", "left")
    same = F.lit(True)
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return joined.select(
        *[F.col(c) for c in numbered.columns if c != "_pos"],
        *[F.when(same, F.col(f"{prefix}{v}")).alias(f"{prefix}{v}") for v in values],
    )


def ntile_in_groups(
    df: DataFrame, group: Sequence[str], order: Sequence, n: int, name: str = "ntile", few_groups: bool = False
) -> DataFrame:
    """Equal-count buckets 1..n within each group, like ``ntile(n)``.

    Rows are numbered over the whole DataFrame in (group, order); each group's
    first position and size come from a grouped aggregate.  Bucket sizes differ
    by at most one, the larger buckets first.  ``few_groups`` says that the
    groups are a bounded code list, so their sizes are broadcast.
    """
    numbered = positions(df, [*group, *order], "_pos")
    stats = numbered.groupBy(*group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_size"))
    joined = numbered.join(F.broadcast(stats) if few_groups else stats, [*group])
    r = F.col("_pos") - F.col("_start")  # 0-based row number in the group
    size = F.col("_size")
    q = F.floor(size / F.lit(n)).cast("long")
    rem = size - q * F.lit(n)
    big = rem * (q + F.lit(1))
    bucket = F.when(r < big, F.floor(r / (q + F.lit(1))) + F.lit(1)).otherwise(
        F.floor((r - big) / q) + rem + F.lit(1)
    )
    return joined.withColumn(name, bucket.cast("int")).drop("_pos", "_start", "_size")


def rank_by_counts(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    name: str = "rank",
    descending: bool = True,
    few_values: bool = False,
) -> DataFrame:
    """Rank with gaps within each group by ``value``: 1 + rows strictly better.

    Counts per (group, value) go through the window, not the rows; the counts
    table is joined back.  Its size is bounded by the number of groups times
    the number of distinct values, not by the number of rows.  ``few_values``
    says that both are bounded code lists, so the table is broadcast.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    v = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*group).orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*group, value, (F.coalesce(F.sum("_c").over(w), F.lit(0)) + F.lit(1)).cast("int").alias(name))
    return df.join(F.broadcast(ranks) if few_values else ranks, [*group, value])
