"""Questions about the awards that titles won.

``awards`` is the award table as stored: ``tconst``, ``award``, ``year`` and
``won`` (1 for a win, 0 for a nomination).  Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL
from screenlens.sources.readers import read_parquet_table


def series_with_awarded_episodes(basics: DataFrame, episodes: DataFrame, awards: DataFrame) -> DataFrame:
    """Series by the number of their episodes that won an award, most first."""
    winners = awards.where("won = 1").select("tconst")
    counts = (
        episodes.join(winners, "tconst", "left_semi")
        .groupBy("parentTconst")
        .agg(F.count_distinct("tconst").alias("awarded_episodes"))
    )
    series = basics.where(F.col("titleType") == "tvSeries").select(F.col("tconst").alias("parentTconst"), "primaryTitle")
    found = series.join(counts, "parentTconst").select("parentTconst", "primaryTitle", "awarded_episodes")
    return found.orderBy(F.desc("awarded_episodes"), "parentTconst")


def latest_award_before_title(basics: DataFrame, crew: DataFrame, awards: DataFrame) -> DataFrame:
    """For each dated title and director, the award that the director's work had last won in an earlier year.

    Ties of one year go to the smallest award, then the smallest title id.  The
    search for the year before runs over one row per director and year, so a
    director of very many titles makes no large window, and the answers are
    joined back by director and year.
    """
    directed = crew.select("tconst", F.explode(F.array_distinct("directors")).alias("director"))
    dated = directed.join(basics.where("startYear is not null").select("tconst", "startYear"), "tconst")
    wins = awards.where("won = 1").select("tconst", "award", "year").distinct().join(directed, "tconst")
    best = wins.groupBy("director", "year").agg(F.min(F.struct("award", "tconst")).alias("won"))
    asked = dated.select("director", F.col("startYear").alias("year"), F.lit(None).cast("struct<award: string, tconst: string>").alias("won"))
    # Wins and titles of one year meet in one row, as min() skips the NULL of a title.
    years = best.select("director", "year", "won").union(asked.distinct()).groupBy("director", "year").agg(F.min("won").alias("won"))
    earlier = Window.partitionBy("director").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("won").isNotNull(), F.struct("year", "won")), ignorenulls=True).over(earlier)
    known = years.select("director", F.col("year").alias("startYear"), latest.alias("latest"))
    return dated.join(known, ["director", "startYear"]).select(
        "tconst",
        "director",
        "startYear",
        F.col("latest.year").alias("award_year"),
        F.col("latest.won.award").alias("award"),
        F.col("latest.won.tconst").alias("awarded_title"),
    )


def series_with_awarded_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return series_with_awarded_episodes(cat.basics, cat.episodes_rowwise, read_parquet_table(spark, folder, "title_awards"))


def latest_award_before_title_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return latest_award_before_title(cat.basics, cat.crew, read_parquet_table(spark, folder, "title_awards"))


SERIES_WITH_AWARDED_EPISODES_SQL = CLEANED_TABLES_SQL + """
SELECT e.parentTconst, b.primaryTitle, count(DISTINCT e.tconst) AS awarded_episodes
FROM episodes e JOIN basics b ON b.tconst = e.parentTconst AND b.titleType = 'tvSeries'
WHERE e.tconst IN (SELECT tconst FROM title_awards WHERE won = 1)
GROUP BY ALL
"""

LATEST_AWARD_BEFORE_TITLE_SQL = CLEANED_TABLES_SQL + """
SELECT t.tconst, t.director, t.startYear, w.year AS award_year, w.award, w.tconst AS awarded_title
FROM (
    SELECT DISTINCT c.tconst, unnest(c.directors) AS director, b.startYear
    FROM crew c JOIN basics b USING (tconst) WHERE b.startYear IS NOT NULL
) t
LEFT JOIN (
    SELECT DISTINCT d.director, a.year, a.award, a.tconst
    FROM title_awards a JOIN (SELECT tconst, unnest(directors) AS director FROM crew) d USING (tconst)
    WHERE a.won = 1
) w ON w.director = t.director AND w.year < t.startYear
QUALIFY row_number() OVER (PARTITION BY t.tconst, t.director ORDER BY w.year DESC, w.award, w.tconst) = 1
"""
