"""Histograms and density estimates computed as Spark aggregates.

Values are never pulled to the driver.  Per-group statistics (one row per
group) and bin grids (a fixed number of rows) are the only small tables, and
they are built by Spark from the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlens.functions.columns import int_div, whole_variance
from screenlens.operators.lineage import cut_lineage


def equal_width_histogram(
    df: DataFrame, value: str, bins: int, scale: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Equal-width bins from the minimum to the maximum of ``value``.

    ``value * scale`` must be an exact integer (``scale`` 10 for one-decimal
    ratings), so bin membership is decided with integer arithmetic: bin ``b``
    covers ``[min + (b-1) w, min + b w)``, the last bin also holds the maximum
    and a value on an inner edge goes to the upper bin.  When all values are
    equal there is one bin.  Empty bins are kept.  Returns ``by``, ``bin``,
    ``lower``, ``upper`` and ``count``.

    Rows are first counted per (group, distinct value), combined map-side, so
    every later step works on a table bounded by the number of distinct
    values, however large or skewed the groups are.
    """
    by = list(by)
    x = F.col(value)
    scaled = (x.cast("decimal(38,6)") * F.lit(scale)).cast("long") if scale != 1 else x.cast("long")
    values = cut_lineage(
        df.where(x.isNotNull())
        .groupBy(*by, scaled.alias("_x"))
        .agg(F.count(F.lit(1)).alias("_c"), F.min(x.cast("double")).alias("_v"))
    )
    stats = values.groupBy(*by).agg(
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx")
    )
    stats = stats.withColumn("_bins", F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.lit(int(bins))))
    # Both sides are small: distinct values, and one statistics row per group.
    joined = values.join(stats, by) if by else values.crossJoin(F.broadcast(stats))
    span = F.col("_hi") - F.col("_lo")
    idx = F.when(span == 0, F.lit(0)).otherwise(
        int_div(F.col("_bins") * (F.col("_x") - F.col("_lo")), F.when(span == 0, 1).otherwise(span))
    )
    b = F.least(idx + F.lit(1), F.col("_bins")).cast("int")
    counts = joined.groupBy(*by, b.alias("bin")).agg(F.sum("_c").alias("count"))
    # The bin grid: one row per group and bin, ``bins`` a parameter.
    grid = stats.crossJoin(df.sparkSession.range(1, int(bins) + 1).select(F.col("id").cast("int").alias("bin"))).where(
        F.col("bin") <= F.col("_bins")
    )
    width = (F.col("_mx") - F.col("_mn")) / F.col("_bins").cast("double")
    grid = grid.select(
        *by,
        "bin",
        (F.col("_mn") + (F.col("bin") - F.lit(1)).cast("double") * width).alias("lower"),
        (F.col("_mn") + F.col("bin").cast("double") * width).alias("upper"),
    )
    return grid.join(counts, [*by, "bin"], "left").select(
        *by, "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def labelled_bins(df: DataFrame, value: str, zooms: dict[str, Sequence[float]]) -> DataFrame:
    """Counts per right-closed bin ``(lower, upper]`` for several edge lists.

    ``zooms`` maps a label to ascending edges; ``math.inf`` as the last edge
    gives an open-ended bin (``upper`` NULL).  All bins of all zoom levels are
    counted in one aggregate over one scan; empty bins have count 0.
    """
    x = F.col(value)
    aggs = []
    labels = []
    for zoom, edges in zooms.items():
        for lo, hi in zip(edges[:-1], edges[1:]):
            cond = x > F.lit(lo)
            if not math.isinf(hi):
                cond = cond & (x <= F.lit(hi))
            alias = f"_b{len(labels)}"
            labels.append((zoom, int(lo), None if math.isinf(hi) else int(hi), alias))
            aggs.append(F.count_if(cond).alias(alias))
    counted = df.where(x.isNotNull()).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(z).alias("zoom"),
                F.lit(lo).cast("long").alias("lower"),
                F.lit(hi).cast("long").alias("upper"),
                F.col(a).cast("long").alias("count"),
            )
            for z, lo, hi, a in labels
        ]
    )
    return counted.select(F.inline(rows))


def gaussian_density(df: DataFrame, value: str, points: int = 100, decimals: int = 6) -> DataFrame:
    """Gaussian kernel density of one-decimal values on evenly spaced points.

    Bandwidth is Scott's rule, ``s * n^(-1/5)`` with the sample deviation
    ``s``.  Values are first counted per distinct value; the statistics and
    the kernel sums both come from those counts, so the data is read once and
    the kernel sum runs over distinct values times grid points, not rows times
    points.  No rows when there are fewer than two values or they are all
    equal.
    """
    x = F.col(value)
    tenth = (x.cast("decimal(3,1)") * F.lit(10)).cast("long")
    weights = df.where(x.isNotNull()).groupBy(tenth.alias("_t")).agg(F.count(F.lit(1)).alias("_w"))
    n = F.sum("_w")
    s1 = F.sum(F.col("_w") * F.col("_t"))
    s2 = F.sum(F.col("_w") * F.col("_t") * F.col("_t"))
    stats = weights.agg(
        n.alias("_n"),
        F.when(n > 1, F.sqrt(whole_variance(n, s1, s2)) / F.lit(10.0)).alias("_s"),
        (F.min("_t").cast("double") / F.lit(10.0)).alias("_mn"),
        (F.max("_t").cast("double") / F.lit(10.0)).alias("_mx"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    # One statistics row times ``points`` evaluation points.
    grid = stats.crossJoin(df.sparkSession.range(0, int(points)).select(F.col("id").cast("int").alias("i")))
    grid = grid.withColumn(
        "point", F.col("_mn") + F.col("i").cast("double") * (F.col("_mx") - F.col("_mn")) / F.lit(float(points - 1))
    )
    values = weights.select((F.col("_t").cast("double") / F.lit(10.0)).alias("_x"), "_w")
    # The grid has ``points`` rows, a parameter, so it is the broadcast side.
    pairs = values.crossJoin(F.broadcast(grid))
    z = (F.col("point") - F.col("_x")) / F.col("_h")
    kernel = F.col("_w").cast("double") * F.exp(-(z * z) / F.lit(2.0))
    dens = pairs.groupBy("i", "point", "_n", "_h").agg(F.sum(kernel).alias("_k"))
    scaled = F.col("_k") / (F.col("_n").cast("double") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return dens.select("i", "point", F.round(scaled, decimals).alias("density"))
