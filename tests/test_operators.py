"""The skew-safe operators give the same answers as Spark's window functions.

The input has one group holding about a third of the rows, ties in the
ordering value, and NULL values.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from screenlens.operators.ranking import (
    first_per_group,
    ntile_in_groups,
    positions,
    previous_in_order,
    rank_by_counts,
    top_k_per_group,
)
from screenlens.operators.skew import join_in_parts


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("part_size", [1_000_000, 10])
def test_join_in_parts_equals_a_plain_join(spark, how, part_size):
    keys = [None if i % 50 == 7 else "hot" if i % 3 == 0 else f"k{i % 40}" for i in range(600)]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, place int")
    lookup = spark.createDataFrame([("hot", "H"), *[(f"k{i}", None if i == 4 else f"K{i}") for i in range(30)]], "key string, name string")
    found = join_in_parts(rows, lookup, "key", "place", how, part_size)
    assert found.columns == ["key", "place", "name"]
    assert sorted(found.collect(), key=str) == sorted(rows.join(lookup, "key", how).collect(), key=str)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(40)}"
        score = rng.choice([None, 1.0, 2.5, 2.5, 3.0, 7.5, 9.0]) if i % 11 else None
        data.append((i, group, score, rng.randrange(5)))
    return spark.createDataFrame(data, "id int, grp string, score double, small int").repartition(7)


def _as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_positions_match_row_number(rows):
    order = [F.col("grp").asc(), F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = positions(rows, order, "pos")
    want = rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert _as_set(got, ["id", "pos"]) == _as_set(want, ["id", "pos"])


def test_previous_in_order_matches_lag(rows):
    got = previous_in_order(rows, ["grp"], ["small", "id"], ["score"], "prev_")
    w = Window.partitionBy("grp").orderBy("small", "id")
    want = rows.withColumn("prev_score", F.lag("score").over(w))
    assert _as_set(got, ["id", "prev_score"]) == _as_set(want, ["id", "prev_score"])


@pytest.mark.parametrize("n", [1, 3, 4, 7])
def test_ntile_in_groups_matches_ntile(rows, n):
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = ntile_in_groups(rows, ["grp"], order, n, "bucket")
    want = rows.withColumn("bucket", F.ntile(n).over(Window.partitionBy("grp").orderBy(*order)))
    assert _as_set(got, ["id", "bucket"]) == _as_set(want, ["id", "bucket"])


def test_rank_by_counts_matches_rank(rows):
    non_null = rows.where(F.col("score").isNotNull())
    got = rank_by_counts(non_null, ["grp"], "score", "rk")
    want = non_null.withColumn("rk", F.rank().over(Window.partitionBy("grp").orderBy(F.col("score").desc())))
    assert _as_set(got, ["id", "rk"]) == _as_set(want, ["id", "rk"])


def test_first_and_top_k_per_group(rows):
    non_null = rows.where(F.col("score").isNotNull())
    got = first_per_group(non_null, ["grp"], [-F.col("score"), F.col("id")], ["id", "score"])
    w = Window.partitionBy("grp").orderBy(F.col("score").desc(), F.col("id"))
    want = non_null.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    assert _as_set(got, ["grp", "id"]) == _as_set(want, ["grp", "id"])
    top3 = top_k_per_group(non_null, ["grp"], [F.col("score").desc(), F.col("id")], 3)
    want3 = non_null.withColumn("rn", F.row_number().over(w)).where("rn <= 3")
    assert _as_set(top3, ["id"]) == _as_set(want3, ["id"])
