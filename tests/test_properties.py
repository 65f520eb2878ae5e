"""Properties: results do not depend on partitioning, and rounding helpers are exact."""

from __future__ import annotations

import decimal
import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalize
from screenlens.functions.columns import hundredths_half_up, percent_half_up, shortest_decimal, two_decimals
from screenlens.plans import people, profile, regions, series, titles
from screenlens.plans.catalog import Catalog
from screenlens.sources.schemas import RAW_TABLES

QUERIES = {
    "top_genres_by_decade": lambda c: titles.top_genres_by_decade(c.basics, c.ratings),
    "ordered_cast": lambda c: people.ordered_cast(c.principals, c.names),
    "writer_year_streaks": lambda c: people.writer_year_streaks(c.basics, c.crew, c.names),
    "high_rated_actors_by_region": lambda c: regions.high_rated_actors_by_region(c.akas, c.ratings, c.principals, c.names),
    "rating_quartiles_by_region": lambda c: regions.rating_quartiles_by_region(c.akas, c.basics, c.ratings),
    "episode_rating_drops": lambda c: series.episode_rating_drops(c.episodes, c.ratings, c.basics),
    "consistent_series": lambda c: series.consistent_series(c.episodes, c.ratings, c.basics),
    "histogram": lambda c: profile.histogram(c.ratings),
}


def _repartitioned(spark, folder, n):
    base = Catalog.from_parquet(spark, folder)
    return Catalog(spark, {t: base.raw(t).repartition(n) for t in RAW_TABLES})


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_results_survive_repartitioning(spark, name):
    folder = data_dir("odd")
    query = QUERIES[name]
    one = normalize(tuple(r) for r in query(_repartitioned(spark, folder, 1)).collect())
    many = normalize(tuple(r) for r in query(_repartitioned(spark, folder, 17)).collect())
    assert one == many


def _half_up(num: int, den: int) -> int:
    q = decimal.Decimal(100 * num) / decimal.Decimal(den)
    return int(q.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def test_rounding_helpers_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    pairs = [(rng.randrange(0, 10**7), rng.randrange(1, 10**4)) for _ in range(2000)]
    pairs += [(1, 8), (3, 8), (5, 8), (61250, 10000), (0, 1), (7, 7)]
    df = spark.createDataFrame(pairs, "num long, den long")
    rows = df.select(
        "num", "den",
        hundredths_half_up(F.col("num"), F.col("den")).alias("h"),
        percent_half_up(F.col("num"), F.col("den")).alias("p"),
    ).collect()
    for r in rows:
        expected = _half_up(r.num, r.den)
        assert r.h == expected, (r.num, r.den)
        assert r.p == _half_up(100 * r.num, r.den) / 100.0


def test_decimal_text_forms(spark):
    values = [610, 0, 50, -160, 25, -5, 100, 1000, -1, 12345]
    df = spark.createDataFrame([(v,) for v in values], "h long")
    rows = df.select(two_decimals(F.col("h")).alias("two"), shortest_decimal(F.col("h")).alias("short")).collect()
    assert [r.two for r in rows] == ["6.10", "0.00", "0.50", "-1.60", "0.25", "-0.05", "1.00", "10.00", "-0.01", "123.45"]
    assert [r.short for r in rows] == ["6.1", "0.0", "0.5", "-1.6", "0.25", "-0.05", "1.0", "10.0", "-0.01", "123.45"]
