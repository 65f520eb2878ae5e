"""Queries about series and their episodes.

One daily series can hold a large share of all episodes.  Episode counts and
rating sums are therefore aggregated per parent before any join (Spark
combines them map-side), and the one query that needs episode order within a
parent uses the skew-safe ``previous_in_order`` instead of a window per parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.functions.columns import is_actor, mean_rating, rating_stddev, tenths
from screenlens.operators.lineage import cut_lineage
from screenlens.operators.ranking import previous_in_order, top_k
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL, UNKNOWN, rated, voted

SERIES = "tvSeries"


def _series(basics: DataFrame) -> DataFrame:
    return basics.where(F.col("titleType") == SERIES)


def _episode_counts(episodes: DataFrame) -> DataFrame:
    return episodes.groupBy(F.col("parentTconst").alias("tconst")).agg(F.count(F.lit(1)).alias("numEpisodes"))


# --------------------------------------------------------------------------
# Episode counts


def series_by_episode_count(basics: DataFrame, episodes: DataFrame) -> DataFrame:
    """Every series with at least one episode and its episode count, most first."""
    return (
        _series(basics)
        .select("tconst", "primaryTitle")
        .join(_episode_counts(episodes), "tconst")
        .orderBy(F.col("numEpisodes").desc(), F.col("tconst").asc())
    )


def series_above_mean_length(
    basics: DataFrame, ratings: DataFrame, episodes: DataFrame, rating_threshold: float = 7.0
) -> DataFrame:
    """Well-rated series with more episodes than the mean of well-rated series.

    The comparison ``numEpisodes > sum / count`` is made exactly as
    ``numEpisodes * count > sum`` against a one-row aggregate.
    """
    # Both the rows and their mean come from this table, so it is made once.
    group = cut_lineage(
        _series(basics)
        .select("tconst", "primaryTitle")
        .join(voted(ratings).where(F.col("averageRating") > rating_threshold), "tconst")
        .join(_episode_counts(episodes), "tconst")
    )
    totals = group.agg(F.sum("numEpisodes").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    # One row: the group's total and size.
    return (
        group.crossJoin(F.broadcast(totals))
        .where(F.col("numEpisodes") * F.col("_cnt") > F.col("_sum"))
        .select("tconst", "primaryTitle", "averageRating", "numVotes", "numEpisodes")
    )


def series_by_episode_count_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return series_by_episode_count(cat.basics, cat.episodes)


def series_above_mean_length_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return series_above_mean_length(cat.basics, cat.ratings, cat.episodes)


SERIES_BY_EPISODE_COUNT_SQL = CLEANED_TABLES_SQL + """
SELECT b.tconst, b.primaryTitle, count(*) AS numEpisodes
FROM basics b JOIN episodes e ON e.parentTconst = b.tconst
WHERE b.titleType = 'tvSeries'
GROUP BY b.tconst, b.primaryTitle
ORDER BY numEpisodes DESC, b.tconst
"""
SERIES_ABOVE_MEAN_LENGTH_SQL = CLEANED_TABLES_SQL + """
, g AS (
    SELECT b.tconst, b.primaryTitle, r.averageRating, r.numVotes, count(*) AS numEpisodes
    FROM basics b JOIN voted r ON r.tconst = b.tconst JOIN episodes e ON e.parentTconst = b.tconst
    WHERE b.titleType = 'tvSeries' AND r.averageRating > 7.0
    GROUP BY b.tconst, b.primaryTitle, r.averageRating, r.numVotes
)
SELECT * FROM g WHERE numEpisodes > (SELECT avg(numEpisodes) FROM g)
"""


# --------------------------------------------------------------------------
# Directors and actors who meet on episodes of several series


def director_actor_collaborations(
    episodes: DataFrame, basics: DataFrame, principals: DataFrame, crew: DataFrame, names: DataFrame
) -> DataFrame:
    """Director and actor pairs who share episodes of more than one series.

    Pairs are formed per episode between that episode's directors and its
    actors; (director, actor, series) triples are de-duplicated before the
    distinct series are counted.
    """
    eps = episodes.join(_series(basics).select(F.col("tconst").alias("parentTconst")), "parentTconst", "left_semi")
    eps = eps.select("tconst", "parentTconst")
    directors = (
        crew.select("tconst", F.explode("directors").alias("director"))
        .join(eps, "tconst")
        .distinct()
    )
    actors = principals.where(is_actor("category")).select("tconst", F.col("nconst").alias("actor"))
    pairs = (
        directors.join(actors, "tconst")
        .select("director", "actor", "parentTconst")
        .distinct()
        .groupBy("director", "actor")
        .agg(F.count(F.lit(1)).alias("num_series"))
        .where(F.col("num_series") > 1)
    )
    people = names.select("nconst", "primaryName")
    return (
        pairs.join(people.select(F.col("nconst").alias("director"), F.col("primaryName").alias("director_name")), "director")
        .join(people.select(F.col("nconst").alias("actor"), F.col("primaryName").alias("actor_name")), "actor")
        .select("director_name", "actor_name", "num_series")
    )


def director_actor_collaborations_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return director_actor_collaborations(cat.episodes_rowwise, cat.basics, cat.principals_rowwise, cat.crew, cat.names)


DIRECTOR_ACTOR_COLLABORATIONS_SQL = CLEANED_TABLES_SQL + """
, eps AS (SELECT tconst, parentTconst FROM episodes WHERE parentTconst IN (SELECT tconst FROM basics WHERE titleType = 'tvSeries')),
d AS (SELECT tconst, unnest(directors) AS director FROM crew),
p AS (
    SELECT d.director, a.nconst AS actor, count(DISTINCT eps.parentTconst) AS num_series
    FROM eps JOIN d ON d.tconst = eps.tconst JOIN principals a ON a.tconst = eps.tconst
    WHERE a.category IN ('actor', 'actress')
    GROUP BY d.director, a.nconst HAVING count(DISTINCT eps.parentTconst) > 1
)
SELECT dn.primaryName AS director_name, an.primaryName AS actor_name, p.num_series
FROM p JOIN names dn ON dn.nconst = p.director JOIN names an ON an.nconst = p.actor
"""


# --------------------------------------------------------------------------
# Most localized series


def most_localized_series(basics: DataFrame, episodes: DataFrame, akas: DataFrame, top_n: int = 100) -> DataFrame:
    """Series whose episodes carry aliases in the most distinct known regions."""
    regions = (
        akas.where(F.col("region") != UNKNOWN)
        .select(F.col("titleId").alias("tconst"), "region")
        .join(episodes.select("tconst", "parentTconst"), "tconst")
        .select("parentTconst", "region")
        .distinct()
        .groupBy(F.col("parentTconst").alias("series_id"))
        .agg(F.count(F.lit(1)).alias("num_localizations"))
    )
    series = _series(basics).select(F.col("tconst").alias("series_id"), "primaryTitle")
    return top_k(
        series.join(regions, "series_id"), top_n, [F.col("num_localizations").desc(), F.col("series_id").asc()]
    ).select("series_id", "primaryTitle", "num_localizations")


def most_localized_series_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return most_localized_series(cat.basics, cat.episodes_rowwise, cat.akas_rowwise)


MOST_LOCALIZED_SERIES_SQL = CLEANED_TABLES_SQL + """
SELECT b.tconst AS series_id, b.primaryTitle, count(DISTINCT a.region) AS num_localizations
FROM basics b JOIN episodes e ON e.parentTconst = b.tconst JOIN akas a ON a.titleId = e.tconst
WHERE b.titleType = 'tvSeries' AND a.region <> 'Unknown'
GROUP BY b.tconst, b.primaryTitle
ORDER BY num_localizations DESC, series_id ASC LIMIT 100
"""


# --------------------------------------------------------------------------
# Consistently good series


def consistent_series(
    episodes: DataFrame,
    ratings: DataFrame,
    basics: DataFrame,
    min_episodes: int = 3,
    min_votes: int = 100_000,
    top_n: int = 10,
) -> DataFrame:
    """Parents with the best mean episode rating, steadier first on ties."""
    stats = (
        episodes.select("tconst", "parentTconst")
        .join(voted(ratings), "tconst")
        .groupBy("parentTconst")
        .agg(
            mean_rating("averageRating").alias("avg_rating"),
            rating_stddev("averageRating").alias("stddev_rating"),
            F.count(F.lit(1)).alias("episode_count"),
            F.sum("numVotes").cast("long").alias("total_votes"),
        )
        .where((F.col("episode_count") >= min_episodes) & (F.col("total_votes") >= min_votes))
    )
    titled = stats.join(basics.select(F.col("tconst").alias("parentTconst"), "primaryTitle"), "parentTconst")
    return top_k(
        titled,
        top_n,
        [F.col("avg_rating").desc(), F.col("stddev_rating").asc_nulls_last(), F.col("parentTconst").asc()],
    ).select("parentTconst", "avg_rating", "stddev_rating", "episode_count", "total_votes", "primaryTitle")


def consistent_series_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return consistent_series(cat.episodes, cat.ratings, cat.basics)


CONSISTENT_SERIES_SQL = CLEANED_TABLES_SQL + """
, s AS (
    SELECT e.parentTconst,
           CAST(sum(CAST(r.averageRating * 10 AS BIGINT)) AS DOUBLE) / count(*) / 10 AS avg_rating,
           CASE WHEN count(*) > 1 THEN
               sqrt(CAST(count(*) * sum(CAST(r.averageRating * 10 AS BIGINT) * CAST(r.averageRating * 10 AS BIGINT))
                         - sum(CAST(r.averageRating * 10 AS BIGINT)) * sum(CAST(r.averageRating * 10 AS BIGINT)) AS DOUBLE)
                    / CAST(count(*) * (count(*) - 1) AS DOUBLE)) / 10.0 END AS stddev_rating,
           count(*) AS episode_count, CAST(sum(r.numVotes) AS BIGINT) AS total_votes
    FROM episodes e JOIN voted r ON r.tconst = e.tconst
    GROUP BY e.parentTconst
    HAVING count(*) >= 3 AND sum(r.numVotes) >= 100000
)
SELECT s.*, b.primaryTitle FROM s JOIN basics b ON b.tconst = s.parentTconst
ORDER BY avg_rating DESC, stddev_rating ASC NULLS LAST, parentTconst ASC LIMIT 10
"""


# --------------------------------------------------------------------------
# Genres of series that never end


def genre_completion_rates(episodes: DataFrame, basics: DataFrame, top_n: int = 10) -> DataFrame:
    """Genres whose series (with episodes) most often lack an end year."""
    parents = episodes.select(F.col("parentTconst").alias("tconst")).distinct()
    with_episodes = _series(basics).join(parents, "tconst", "left_semi")
    stats = (
        with_episodes.select(F.explode("genres").alias("genre"), "endYear")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("total_series"),
            F.count("endYear").alias("completed_series"),
        )
    )
    rate = (F.lit(100) * F.col("completed_series")).cast("double") / F.col("total_series").cast("double")
    rates = stats.select(
        "genre", "total_series", "completed_series", rate.alias("completion_rate"),
        (F.lit(100.0) - rate).alias("incomplete_rate"),
    )
    return top_k(rates, top_n, [F.col("incomplete_rate").desc(), F.col("genre").asc()])


def genre_completion_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return genre_completion_rates(cat.episodes_rowwise, cat.basics)


GENRE_COMPLETION_RATES_SQL = CLEANED_TABLES_SQL + """
, s AS (SELECT * FROM basics WHERE titleType = 'tvSeries' AND tconst IN (SELECT parentTconst FROM episodes)),
g AS (
    SELECT genre, count(*) AS total_series, count(endYear) AS completed_series
    FROM (SELECT unnest(genres) AS genre, endYear FROM s) GROUP BY genre
)
SELECT genre, total_series, completed_series,
       CAST(100 * completed_series AS DOUBLE) / total_series AS completion_rate,
       100.0::DOUBLE - CAST(100 * completed_series AS DOUBLE) / total_series AS incomplete_rate
FROM g ORDER BY incomplete_rate DESC, genre ASC LIMIT 10
"""


# --------------------------------------------------------------------------
# Rating drops between consecutive episodes


def episode_rating_drops(episodes: DataFrame, ratings: DataFrame, basics: DataFrame, min_votes: int = 1000) -> DataFrame:
    """Well-voted episodes rated below the previous well-voted episode of their parent.

    Episodes of one parent are ordered by season, episode and id across season
    boundaries.  The previous episode is found with a range-partitioned
    numbering and an equi-join, so a parent with a huge share of episodes is
    spread over many tasks.
    """
    well_voted = (
        episodes.select("tconst", "parentTconst", "seasonNumber", "episodeNumber")
        .join(rated(ratings).where(F.col("numVotes") >= min_votes), "tconst")
    )
    with_prev = previous_in_order(
        well_voted, ["parentTconst"], ["seasonNumber", "episodeNumber", "tconst"], ["averageRating"], "previous_"
    )
    drops = with_prev.where(F.col("averageRating") < F.col("previous_averageRating")).select(
        "tconst", "parentTconst", "seasonNumber", "episodeNumber", "averageRating", "numVotes",
        F.col("previous_averageRating").alias("previousRating"),
        (F.col("previous_averageRating") - F.col("averageRating")).alias("ratingDrop"),
    )
    titles = basics.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("seriesTitle"))
    return (
        drops.join(titles, "parentTconst", "left")
        .select(
            "tconst", "parentTconst", "seasonNumber", "episodeNumber", "averageRating", "numVotes",
            "seriesTitle", "previousRating", "ratingDrop",
        )
        .orderBy(F.col("ratingDrop").desc(), F.col("tconst").asc())
    )


def episode_rating_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return episode_rating_drops(cat.episodes, cat.ratings, cat.basics)


EPISODE_RATING_DROPS_SQL = CLEANED_TABLES_SQL + """
, r AS (
    SELECT e.tconst, e.parentTconst, e.seasonNumber, e.episodeNumber, x.averageRating, x.numVotes,
           lag(x.averageRating) OVER (PARTITION BY e.parentTconst ORDER BY e.seasonNumber, e.episodeNumber, e.tconst)
               AS previousRating
    FROM episodes e JOIN rated x ON x.tconst = e.tconst
    WHERE x.numVotes >= 1000
)
SELECT r.tconst, r.parentTconst, r.seasonNumber, r.episodeNumber, r.averageRating, r.numVotes,
       b.primaryTitle AS seriesTitle, r.previousRating,
       CAST(r.previousRating - r.averageRating AS DECIMAL(4,1)) AS ratingDrop
FROM r LEFT JOIN basics b ON b.tconst = r.parentTconst
WHERE r.averageRating < r.previousRating
"""


# --------------------------------------------------------------------------
# Series with the most outstanding episodes


def series_with_top_episodes(
    episodes: DataFrame,
    ratings: DataFrame,
    basics: DataFrame,
    min_rating: float = 9.0,
    min_votes: int = 1000,
    top_n: int = 10,
) -> DataFrame:
    """Series with the most episodes rated at least ``min_rating`` with ``min_votes`` votes."""
    outstanding = rated(ratings).where((F.col("averageRating") >= min_rating) & (F.col("numVotes") >= min_votes))
    counts = (
        episodes.select("tconst", "parentTconst")
        .join(outstanding.select("tconst"), "tconst")
        .groupBy("parentTconst")
        .agg(F.count(F.lit(1)).alias("top_episodes"))
    )
    series = _series(basics).select(F.col("tconst").alias("parentTconst"), "primaryTitle")
    return top_k(
        counts.join(series, "parentTconst"), top_n, [F.col("top_episodes").desc(), F.col("parentTconst").asc()]
    ).select("parentTconst", "primaryTitle", "top_episodes")


def series_with_top_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return series_with_top_episodes(cat.episodes, cat.ratings, cat.basics)


SERIES_WITH_TOP_EPISODES_SQL = CLEANED_TABLES_SQL + """
SELECT e.parentTconst, b.primaryTitle, count(*) AS top_episodes
FROM episodes e JOIN rated r ON r.tconst = e.tconst JOIN basics b ON b.tconst = e.parentTconst
WHERE r.averageRating >= 9.0 AND r.numVotes >= 1000 AND b.titleType = 'tvSeries'
GROUP BY e.parentTconst, b.primaryTitle
ORDER BY top_episodes DESC, e.parentTconst ASC LIMIT 10
"""


# --------------------------------------------------------------------------
# Series with declining seasons


def declining_seasons(episodes: DataFrame, ratings: DataFrame, basics: DataFrame, top_n: int = 10) -> DataFrame:
    """Series with the most seasons whose mean episode rating fell below the previous season's.

    Means are compared exactly, as cross-multiplied integer sums of tenths.
    Episodes are summed per (parent, season) before the join to series, so a
    parent with a huge share of episodes reaches it as a few rows; the window
    runs over one row per season of a series, not over episodes.
    """
    seasons = (
        episodes.select("tconst", "parentTconst", "seasonNumber")
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
        .groupBy("parentTconst", "seasonNumber")
        .agg(F.sum(tenths("averageRating")).alias("_t"), F.count(F.lit(1)).alias("_n"))
        .join(_series(basics).select(F.col("tconst").alias("parentTconst")), "parentTconst", "left_semi")
    )
    w = Window.partitionBy("parentTconst").orderBy("seasonNumber")
    marked = seasons.select(
        "parentTconst",
        (
            F.col("_t").cast("decimal(38,0)") * F.lag("_n").over(w).cast("decimal(38,0)")
            < F.lag("_t").over(w).cast("decimal(38,0)") * F.col("_n").cast("decimal(38,0)")
        ).alias("_down"),
    )
    counts = (
        marked.groupBy("parentTconst")
        .agg(F.count(F.lit(1)).alias("seasons"), F.count_if(F.col("_down")).alias("declining"))
        .where(F.col("declining") > 0)
    )
    titled = counts.join(basics.select(F.col("tconst").alias("parentTconst"), "primaryTitle"), "parentTconst")
    return top_k(titled, top_n, [F.col("declining").desc(), F.col("parentTconst").asc()]).select(
        "parentTconst", "primaryTitle", "seasons", "declining"
    )


def declining_seasons_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return declining_seasons(cat.episodes, cat.ratings, cat.basics)


DECLINING_SEASONS_SQL = CLEANED_TABLES_SQL + """
, s AS (
    SELECT e.parentTconst, e.seasonNumber, sum(CAST(r.averageRating * 10 AS BIGINT)) AS t, count(*) AS n
    FROM episodes e JOIN rated r ON r.tconst = e.tconst JOIN basics b ON b.tconst = e.parentTconst
    WHERE b.titleType = 'tvSeries'
    GROUP BY e.parentTconst, e.seasonNumber
),
m AS (
    SELECT parentTconst,
           t * lag(n) OVER w < lag(t) OVER w * n AS down
    FROM s WINDOW w AS (PARTITION BY parentTconst ORDER BY seasonNumber)
),
c AS (SELECT parentTconst, count(*) AS seasons, count(*) FILTER (WHERE down) AS declining FROM m GROUP BY parentTconst)
SELECT c.parentTconst, b.primaryTitle, c.seasons, c.declining
FROM c JOIN basics b ON b.tconst = c.parentTconst
WHERE c.declining > 0
ORDER BY c.declining DESC, c.parentTconst ASC LIMIT 10
"""


# --------------------------------------------------------------------------
# Season-by-season rating trend


def season_rating_trends(episodes: DataFrame, ratings: DataFrame, basics: DataFrame) -> DataFrame:
    """Mean episode rating per season of each series and its change from the previous season.

    Seasons without a rated episode are left out, so the previous season is
    the previous one listed.  Rating sums are taken per (series, season)
    before the join to series, and the window runs over one row per season.
    """
    seasons = (
        episodes.select("tconst", "parentTconst", "seasonNumber")
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
        .groupBy("parentTconst", "seasonNumber")
        .agg(mean_rating("averageRating").alias("avg_rating"), F.count(F.lit(1)).alias("episodes"))
        .join(_series(basics).select(F.col("tconst").alias("parentTconst"), "primaryTitle"), "parentTconst")
    )
    w = Window.partitionBy("parentTconst").orderBy("seasonNumber")
    return seasons.select(
        "parentTconst",
        "primaryTitle",
        "seasonNumber",
        F.col("episodes").cast("long").alias("episodes"),
        "avg_rating",
        F.lag("avg_rating").over(w).alias("previous_avg_rating"),
        (F.col("avg_rating") - F.lag("avg_rating").over(w)).alias("change"),
    )


def season_rating_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return season_rating_trends(cat.episodes, cat.ratings, cat.basics)


SEASON_RATING_TRENDS_SQL = CLEANED_TABLES_SQL + """
, s AS (
    SELECT e.parentTconst, b.primaryTitle, e.seasonNumber, count(*) AS episodes,
           CAST(sum(CAST(r.averageRating * 10 AS BIGINT)) AS DOUBLE) / count(*) / 10 AS avg_rating
    FROM episodes e JOIN rated r ON r.tconst = e.tconst JOIN basics b ON b.tconst = e.parentTconst
    WHERE b.titleType = 'tvSeries'
    GROUP BY e.parentTconst, b.primaryTitle, e.seasonNumber
)
SELECT parentTconst, primaryTitle, seasonNumber, episodes, avg_rating,
       lag(avg_rating) OVER w AS previous_avg_rating,
       avg_rating - lag(avg_rating) OVER w AS change
FROM s WINDOW w AS (PARTITION BY parentTconst ORDER BY seasonNumber)
"""
