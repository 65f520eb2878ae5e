"""The wide title table: everything reports and searches need to know of a title, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.columns import is_actor
from screenlens.operators.skew import join_in_parts
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL, UNKNOWN
from screenlens.session import output_folder


def _names_in_order(people: DataFrame, names: DataFrame, name: str) -> DataFrame:
    """Per title, the names of its people by ``place``; each person stands once, at the first place."""
    first = people.groupBy("tconst", "nconst").agg(F.min("place").alias("place"))
    entries = join_in_parts(first, names.select("nconst", "primaryName"), "nconst", spread="tconst", counted=people)
    ordered = F.array_sort(F.collect_list(F.struct("place", "nconst", "primaryName")))
    return entries.groupBy("tconst").agg(ordered["primaryName"].alias(name))


def wide_title_catalog(
    basics: DataFrame,
    ratings: DataFrame,
    akas: DataFrame,
    principals: DataFrame,
    crew: DataFrame,
    episodes: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """One row per title with its rating, directors, cast, regions and number of episodes.

    Every other table is brought to one row per title before it is joined, so
    no title is dropped or repeated.  Lists without entries are empty.
    ``akas`` and ``principals`` may keep exact repeats.
    """
    directed = crew.select("tconst", F.posexplode("directors").alias("place", "nconst"))
    acted = principals.where(is_actor("category")).select("tconst", F.col("ordering").alias("place"), "nconst")
    regions = (
        akas.where(F.col("region") != UNKNOWN)
        .groupBy(F.col("titleId").alias("tconst"))
        .agg(F.array_sort(F.collect_set("region")).alias("regions"))
    )
    counts = episodes.groupBy(F.col("parentTconst").alias("tconst")).agg(F.count(F.lit(1)).alias("episodes"))
    wide = basics.join(ratings, "tconst", "left")
    for part in (_names_in_order(directed, names, "directors"), _names_in_order(acted, names, "cast"), regions, counts):
        wide = wide.join(part, "tconst", "left")
    nothing = F.array().cast("array<string>")
    return wide.select(
        "tconst",
        "titleType",
        "primaryTitle",
        "startYear",
        "runtimeMinutes",
        "genres",
        "averageRating",
        "numVotes",
        *[F.coalesce(F.col(c), nothing).alias(c) for c in ("directors", "cast", "regions")],
        F.coalesce(F.col("episodes"), F.lit(0)).cast("long").alias("episodes"),
    )


def write_wide_title_catalog(catalog: Catalog, out_dir: str) -> DataFrame:
    """Write the wide table to ``out_dir`` as Parquet, replacing an earlier one, and read it back."""
    c = catalog
    wide = wide_title_catalog(
        c.basics, c.ratings, c.akas_rowwise, c.principals_rowwise, c.crew, c.episodes, c.names
    )
    wide.write.mode("overwrite").parquet(out_dir)
    return c.spark.read.schema(wide.schema).parquet(out_dir)


def wide_title_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog.from_parquet(spark, folder)
    return write_wide_title_catalog(catalog, output_folder(spark, "wide-titles", folder))


WIDE_TITLE_CATALOG_SQL = CLEANED_TABLES_SQL + """
, directed AS (
    SELECT tconst, nconst, min(place) AS place
    FROM (SELECT tconst, unnest(directors) AS nconst, generate_subscripts(directors, 1) AS place FROM crew)
    GROUP BY tconst, nconst
),
acted AS (
    SELECT tconst, nconst, min(ordering) AS place FROM principals WHERE category IN ('actor', 'actress')
    GROUP BY tconst, nconst
),
d AS (
    SELECT tconst, list(primaryName ORDER BY place, nconst) AS people FROM directed JOIN names USING (nconst) GROUP BY tconst
),
a AS (
    SELECT tconst, list(primaryName ORDER BY place, nconst) AS people FROM acted JOIN names USING (nconst) GROUP BY tconst
),
r AS (
    SELECT titleId AS tconst, list(DISTINCT region ORDER BY region) AS regions FROM akas WHERE region <> 'Unknown'
    GROUP BY titleId
),
e AS (SELECT parentTconst AS tconst, count(*) AS episodes FROM episodes GROUP BY parentTconst)
SELECT b.tconst, b.titleType, b.primaryTitle, b.startYear, b.runtimeMinutes, b.genres, x.averageRating, x.numVotes,
       COALESCE(d.people, []) AS directors, COALESCE(a.people, []) AS "cast", COALESCE(r.regions, []) AS regions,
       COALESCE(e.episodes, 0) AS episodes
FROM basics b LEFT JOIN ratings x ON x.tconst = b.tconst LEFT JOIN d ON d.tconst = b.tconst
LEFT JOIN a ON a.tconst = b.tconst LEFT JOIN r ON r.tconst = b.tconst LEFT JOIN e ON e.tconst = b.tconst
"""
