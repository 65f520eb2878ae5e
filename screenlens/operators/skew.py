"""Joins in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_in_parts(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: str,
    how: str = "inner",
    part_size: int = 1_000_000,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` with a table of unique keys, so that no task gets all rows of a frequent key.

    Rows of a key with more than ``part_size`` of them are dealt out in parts by
    ``spread``, a column that differs among them, and the key's lookup row is
    copied to each part.  There is at most one such key per ``part_size`` rows,
    so their list is small enough to broadcast.  Where ``rows`` are costly to make,
    ``counted`` is the table they come from, whose keys are counted instead.
    """
    counts = (rows if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > part_size)
    large = F.broadcast(counts.select(key, F.ceil(F.col("_rows") / part_size).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(large, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread), parts).cast("int"))
    copies = lookup.join(large, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copies.drop("_parts"), [key, "_part"], how).drop("_part")
