"""Queries about titles, genres, years and decades.

Each query takes cleaned tables and returns a lazy DataFrame.  The ``*_job``
functions read a catalog folder of raw Parquet tables and run the query with
its default parameters.  ``*_SQL`` constants state the same result in DuckDB
SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.functions.columns import (
    bucket,
    exact_mean,
    hundredths_half_up,
    mean_rating,
    tenths,
    two_decimals,
)
from screenlens.operators.ranking import first_per_group, top_k, top_k_per_group
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL, filter_by_group_limit, filter_by_values, rated, voted

MOVIE = "movie"


# --------------------------------------------------------------------------
# Top genres by decade


def top_genres_by_decade(basics: DataFrame, ratings: DataFrame, top_n: int = 5, decade_start: int = 1990) -> DataFrame:
    """The ``top_n`` genres by mean rating since ``decade_start``, per decade.

    Every rated title of any type counts once per member of its genre list.
    Sums and counts are taken per (genre, decade) first; the genre ranking is
    a window over that small table, so the titles are scanned once.
    """
    rows = (
        basics.where(F.col("startYear") >= decade_start)
        .select("tconst", bucket("startYear", 10).alias("decade"), F.explode("genres").alias("genre"))
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
    )
    cells = rows.groupBy("genre", "decade").agg(
        F.sum(tenths("averageRating")).alias("_sum"), F.count("averageRating").alias("_n")
    )
    by_genre = Window.partitionBy("genre")
    scored = cells.select(
        "genre",
        "decade",
        "_sum",
        "_n",
        (F.sum("_sum").over(by_genre).cast("double") / F.sum("_n").over(by_genre).cast("double")).alias("_score"),
    )
    # One row per (genre, decade): a table bounded by the genre vocabulary and
    # the year span, so ranking it in one partition is cheap.
    ranked = scored.withColumn(
        "_rank", F.dense_rank().over(Window.orderBy(F.col("_score").desc(), F.col("genre").asc()))
    )
    return ranked.where(F.col("_rank") <= top_n).select(
        "genre", "decade", (F.col("_sum").cast("double") / F.col("_n").cast("double") / 10).alias("avg_rating")
    )


def top_genres_by_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return top_genres_by_decade(cat.basics, cat.ratings)


TOP_GENRES_BY_DECADE_SQL = CLEANED_TABLES_SQL + """
, g AS (
    SELECT t.genre, CAST((t.startYear // 10) * 10 AS INTEGER) AS decade, r.averageRating
    FROM (SELECT tconst, startYear, unnest(genres) AS genre FROM basics WHERE startYear >= 1990) t
    JOIN rated r ON r.tconst = t.tconst
),
top AS (
    SELECT genre FROM g GROUP BY genre
    ORDER BY CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / count(averageRating) / 10 DESC, genre ASC LIMIT 5
)
SELECT genre, decade, CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / count(averageRating) / 10 AS avg_rating
FROM g WHERE genre IN (SELECT genre FROM top)
GROUP BY genre, decade
"""


# --------------------------------------------------------------------------
# Top comedy movies per year


def top_genre_movies_per_year(
    basics: DataFrame,
    ratings: DataFrame,
    akas: DataFrame,
    genre: str = "Comedy",
    after_year: int = 2010,
    excluded_language: str = "de",
    min_votes: int = 500,
    per_year: int = 5,
) -> DataFrame:
    """Per year after ``after_year``, the best-rated well-voted movies of a genre.

    Candidates have no alias in ``excluded_language``.  The top ``per_year``
    per year are picked first; winners without any known alias language are
    then dropped and not replaced.  ``akas`` may keep exact repeats: it is
    used only for an anti-join and a set of languages.
    """
    candidates = (
        basics.where(
            (F.col("titleType") == MOVIE)
            & (F.col("startYear") > after_year)
            & F.array_contains("genres", genre)
        )
        .select("tconst", "primaryTitle", "startYear", "genres")
        .join(
            akas.where(F.col("language") == excluded_language).select(F.col("titleId").alias("tconst")),
            "tconst",
            "left_anti",
        )
        .join(rated(ratings).where(F.col("numVotes") > min_votes), "tconst")
    )
    winners = top_k_per_group(
        candidates, ["startYear"], [F.col("averageRating").desc(), F.col("tconst").asc()], per_year
    )
    # At most ``per_year`` winners for each year after ``after_year``.
    listed = (
        akas.where(F.col("language") != "Unknown")
        .select(F.col("titleId").alias("tconst"), "language")
        .join(F.broadcast(winners), "tconst")
        .groupBy(*winners.columns)
        .agg(F.array_join(F.array_sort(F.collect_set("language")), ",").alias("languages"))
    )
    return listed.select(
        "tconst",
        "primaryTitle",
        F.make_date(F.col("startYear"), F.lit(1), F.lit(1)).alias("startYear"),
        F.array_join("genres", ",").alias("genres"),
        "languages",
        "numVotes",
        "averageRating",
    )


def top_genre_movies_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return top_genre_movies_per_year(cat.basics, cat.ratings, cat.akas_rowwise)


TOP_GENRE_MOVIES_PER_YEAR_SQL = CLEANED_TABLES_SQL + """
, cand AS (
    SELECT b.tconst, b.primaryTitle, b.startYear, b.genres, r.numVotes, r.averageRating
    FROM basics b JOIN rated r ON r.tconst = b.tconst
    WHERE b.titleType = 'movie' AND b.startYear > 2010 AND list_contains(b.genres, 'Comedy')
      AND r.numVotes > 500
      AND NOT EXISTS (SELECT 1 FROM akas a WHERE a.titleId = b.tconst AND a.language = 'de')
),
win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY startYear ORDER BY averageRating DESC, tconst ASC) AS rn FROM cand
    ) WHERE rn <= 5
),
langs AS (
    SELECT titleId, string_agg(language, ',' ORDER BY language COLLATE "C") AS languages
    FROM (SELECT DISTINCT titleId, language FROM akas WHERE language <> 'Unknown')
    GROUP BY titleId
)
SELECT w.tconst, w.primaryTitle, make_date(w.startYear, 1, 1) AS startYear, array_to_string(w.genres, ',') AS genres,
       l.languages, w.numVotes, w.averageRating
FROM win w JOIN langs l ON l.titleId = w.tconst
"""


# --------------------------------------------------------------------------
# One movie per decade


def _dated_rated_movies(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    return (
        basics.where((F.col("titleType") == MOVIE) & F.col("startYear").isNotNull())
        .select("tconst", "primaryTitle", "startYear", bucket("startYear", 10).alias("decade"))
        .join(voted(ratings), "tconst")
    )


def best_movie_per_decade(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per decade, the dated movie with the highest rating, most votes breaking ties."""
    movies = _dated_rated_movies(basics, ratings)
    return first_per_group(
        movies,
        ["decade"],
        [-F.col("averageRating"), -F.col("numVotes").cast("long"), F.col("tconst")],
        ["primaryTitle", "startYear", "averageRating", "numVotes"],
    ).select("primaryTitle", "decade", "startYear", "averageRating", "numVotes")


def most_voted_movie_per_decade(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per decade, the dated movie with the most votes, higher rating breaking ties."""
    movies = _dated_rated_movies(basics, ratings)
    return first_per_group(
        movies,
        ["decade"],
        [-F.col("numVotes").cast("long"), -F.col("averageRating"), F.col("tconst")],
        ["primaryTitle", "startYear", "averageRating", "numVotes"],
    ).select("primaryTitle", "decade", "startYear", "averageRating", "numVotes")


def best_movie_per_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return best_movie_per_decade(cat.basics, cat.ratings)


def most_voted_movie_per_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return most_voted_movie_per_decade(cat.basics, cat.ratings)


_DECADE_MOVIES_SQL = CLEANED_TABLES_SQL + """
, m AS (
    SELECT b.tconst, b.primaryTitle, CAST((b.startYear // 10) * 10 AS INTEGER) AS decade, b.startYear,
           r.averageRating, r.numVotes
    FROM basics b JOIN voted r ON r.tconst = b.tconst
    WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL
)
"""
BEST_MOVIE_PER_DECADE_SQL = _DECADE_MOVIES_SQL + """
SELECT primaryTitle, decade, startYear, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY decade ORDER BY averageRating DESC, numVotes DESC, tconst) AS rn FROM m
) WHERE rn = 1
"""
MOST_VOTED_MOVIE_PER_DECADE_SQL = _DECADE_MOVIES_SQL + """
SELECT primaryTitle, decade, startYear, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY decade ORDER BY numVotes DESC, averageRating DESC, tconst) AS rn FROM m
) WHERE rn = 1
"""


# --------------------------------------------------------------------------
# Genre by decade matrix

MATRIX_DECADES = tuple(range(1890, 2030, 10))


def genre_decade_matrix(basics: DataFrame, ratings: DataFrame, decades: Sequence[int] = MATRIX_DECADES) -> DataFrame:
    """Mean movie rating per trimmed genre (rows) and decade (columns), as text.

    Cells are the mean rounded half up to two decimals, or '-' when the genre
    has no rated movie in that decade.  Passing the decades keeps the columns
    fixed and spares Spark a job to discover them.
    """
    rows = (
        basics.where((F.col("titleType") == MOVIE) & F.col("startYear").isNotNull())
        .select("tconst", bucket("startYear", 10).alias("decade"), F.explode("genres").alias("genre"))
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
        .select(F.trim("genre").alias("genre"), "decade", "averageRating")
    )
    cells = rows.groupBy("genre", "decade").agg(
        F.sum(tenths("averageRating")).alias("_t"), F.count("averageRating").alias("_n")
    )
    text = two_decimals(hundredths_half_up(F.col("_t"), F.col("_n") * F.lit(10)))
    wide = cells.groupBy("genre").pivot("decade", list(decades)).agg(F.first(text))
    return wide.select(
        "genre", *[F.coalesce(F.col(str(d)), F.lit("-")).alias(str(d)) for d in decades]
    )


def genre_decade_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return genre_decade_matrix(cat.basics, cat.ratings)


def _matrix_sql() -> str:
    cells = ",\n       ".join(
        f"""COALESCE(max(CASE WHEN decade = {d} THEN cell END), '-') AS "{d}\"""" for d in MATRIX_DECADES
    )
    return CLEANED_TABLES_SQL + f"""
, g AS (
    SELECT trim(t.genre) AS genre, CAST((t.startYear // 10) * 10 AS INTEGER) AS decade, r.averageRating
    FROM (SELECT tconst, startYear, unnest(genres) AS genre FROM basics
          WHERE titleType = 'movie' AND startYear IS NOT NULL) t
    JOIN rated r ON r.tconst = t.tconst
),
c AS (
    SELECT genre, decade, CAST(sum(averageRating * 10) AS BIGINT) AS t, count(*) AS n FROM g GROUP BY genre, decade
),
h AS (SELECT genre, decade, (200 * t + 10 * n) // (20 * n) AS hu FROM c),
f AS (SELECT genre, decade, CAST(hu // 100 AS VARCHAR) || '.' || lpad(CAST(hu % 100 AS VARCHAR), 2, '0') AS cell FROM h)
SELECT genre,
       {cells}
FROM f GROUP BY genre
"""


GENRE_DECADE_MATRIX_SQL = _matrix_sql()


# --------------------------------------------------------------------------
# Simple movie questions


def movies_after_year(basics: DataFrame, after_year: int = 2005) -> DataFrame:
    """Movies released after ``after_year`` (undated movies excluded)."""
    return basics.where((F.col("titleType") == MOVIE) & (F.col("startYear") > after_year)).select(
        "tconst", "primaryTitle", "startYear"
    )


def movies_per_genre(basics: DataFrame) -> DataFrame:
    """Number of distinct movies listing each genre."""
    return (
        basics.where(F.col("titleType") == MOVIE)
        .select("tconst", F.explode(F.array_distinct("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def genre_runtime_rating(basics: DataFrame, ratings: DataFrame, min_movies: int = 100) -> DataFrame:
    """Mean runtime and mean rating of movies per genre with enough movies."""
    movies = (
        basics.where(F.col("titleType") == MOVIE)
        .select("tconst", "runtimeMinutes", F.explode(F.array_distinct("genres")).alias("genre"))
        .join(rated(ratings).select("tconst", "averageRating"), "tconst", "left")
    )
    return (
        movies.groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            exact_mean("runtimeMinutes").alias("avg_runtime"),
            mean_rating("averageRating").alias("avg_rating"),
        )
        .where(F.col("movie_count") >= min_movies)
    )


def longest_movies(basics: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` movies with the longest runtime."""
    movies = basics.where((F.col("titleType") == MOVIE) & F.col("runtimeMinutes").isNotNull())
    return top_k(movies, top_n, [F.col("runtimeMinutes").desc(), F.col("tconst").asc()]).select(
        "tconst", "primaryTitle", "runtimeMinutes"
    )


def busiest_years(basics: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` years with the most movies."""
    counts = (
        basics.where((F.col("titleType") == MOVIE) & F.col("startYear").isNotNull())
        .groupBy("startYear")
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    return top_k(counts, top_n, [F.col("movies").desc(), F.col("startYear").asc()])


def titles_by_type(basics: DataFrame, values: Sequence[str] = ("movie", "tvMovie"), invert: bool = False) -> DataFrame:
    """Cleaned titles whose type is (or, with ``invert``, is not) in ``values``."""
    return filter_by_values(basics, "titleType", values, invert)


def runtime_limit_filter(basics: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Cleaned titles whose runtime is within the plausible limit of their type."""
    return filter_by_group_limit(basics, "titleType", "runtimeMinutes", limits)


def movies_after_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return movies_after_year(Catalog.from_parquet(spark, folder).basics)


def movies_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return movies_per_genre(Catalog.from_parquet(spark, folder).basics)


def genre_runtime_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return genre_runtime_rating(cat.basics, cat.ratings)


def longest_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_movies(Catalog.from_parquet(spark, folder).basics)


def busiest_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_years(Catalog.from_parquet(spark, folder).basics)


def titles_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return titles_by_type(Catalog.from_parquet(spark, folder).basics)


def runtime_limit_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_limit_filter(Catalog.from_parquet(spark, folder).basics)


MOVIES_AFTER_YEAR_SQL = CLEANED_TABLES_SQL + """
SELECT tconst, primaryTitle, startYear FROM basics WHERE titleType = 'movie' AND startYear > 2005
"""
MOVIES_PER_GENRE_SQL = CLEANED_TABLES_SQL + """
SELECT genre, count(DISTINCT tconst) AS movies
FROM (SELECT tconst, unnest(genres) AS genre FROM basics WHERE titleType = 'movie') GROUP BY genre
"""
GENRE_RUNTIME_RATING_SQL = CLEANED_TABLES_SQL + """
, m AS (
    SELECT DISTINCT t.tconst, t.genre, t.runtimeMinutes, r.averageRating
    FROM (SELECT tconst, runtimeMinutes, unnest(genres) AS genre FROM basics WHERE titleType = 'movie') t
    LEFT JOIN rated r ON r.tconst = t.tconst
)
SELECT genre, count(*) AS movie_count,
       CAST(sum(runtimeMinutes) AS DOUBLE) / count(runtimeMinutes) AS avg_runtime,
       CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / count(averageRating) / 10 AS avg_rating
FROM m GROUP BY genre HAVING count(*) >= 100
"""
LONGEST_MOVIES_SQL = CLEANED_TABLES_SQL + """
SELECT tconst, primaryTitle, runtimeMinutes FROM basics
WHERE titleType = 'movie' AND runtimeMinutes IS NOT NULL
ORDER BY runtimeMinutes DESC, tconst ASC LIMIT 5
"""
BUSIEST_YEARS_SQL = CLEANED_TABLES_SQL + """
SELECT startYear, count(*) AS movies FROM basics
WHERE titleType = 'movie' AND startYear IS NOT NULL
GROUP BY startYear ORDER BY movies DESC, startYear ASC LIMIT 10
"""
TITLES_BY_TYPE_SQL = CLEANED_TABLES_SQL + """
SELECT * FROM basics WHERE titleType IN ('movie', 'tvMovie')
"""
RUNTIME_LIMIT_FILTER_SQL = CLEANED_TABLES_SQL + """
SELECT * FROM basics
WHERE runtimeMinutes IS NOT NULL AND runtimeMinutes <= CASE titleType
    WHEN 'short' THEN 30 WHEN 'tvShort' THEN 30
    WHEN 'tvSeries' THEN 60 WHEN 'tvMiniSeries' THEN 60 WHEN 'tvEpisode' THEN 60
    WHEN 'video' THEN 100 WHEN 'videoGame' THEN 150
    WHEN 'movie' THEN 180 WHEN 'tvMovie' THEN 180 WHEN 'tvSpecial' THEN 180 END
"""


# --------------------------------------------------------------------------
# Ratings by genre, decade and type


def rating_cube(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number of rated titles and their mean rating by genre, decade and type, with every subtotal.

    NULL in one of the three columns stands for all.  A title counts once in the
    rows of each of its genres, and once where the genre is NULL, so it is dealt
    out to its genres and to "all genres" before the subtotals are made.  Those
    come from the summed groups, not from the titles.
    """
    every = F.explode(F.concat(F.array_distinct("genres"), F.array(F.lit(None).cast("string")))).alias("genre")
    rows = basics.join(rated(ratings).select("tconst", "averageRating"), "tconst").select(
        every, bucket("startYear", 10).alias("decade"), "titleType", tenths("averageRating").alias("_tenths")
    )
    groups = rows.groupBy("genre", "decade", "titleType").agg(F.count(F.lit(1)).alias("_titles"), F.sum("_tenths").alias("_tenths"))
    genre, decade, kind = (F.col(c) for c in ("genre", "decade", "titleType"))
    cube = groups.groupingSets([(genre, decade, kind), (genre, decade), (genre, kind), (genre,)], genre, decade, kind).agg(
        F.sum("_titles").alias("titles"), F.sum("_tenths").alias("_tenths"), F.grouping("decade").alias("_all")
    )
    dated = cube.where((F.col("_all") == 1) | F.col("decade").isNotNull())  # undated titles only count in rows for all decades
    mean = F.col("_tenths").cast("double") / (F.col("titles") * 10).cast("double")
    return dated.select("genre", "decade", "titleType", "titles", mean.alias("avg_rating"))


def rating_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return rating_cube(cat.basics, cat.ratings)


RATING_CUBE_SQL = CLEANED_TABLES_SQL + """
, rated_titles AS (
    SELECT b.tconst, CAST(floor(b.startYear / 10) * 10 AS INTEGER) AS decade, b.titleType, b.genres, r.averageRating
    FROM basics b JOIN ratings r USING (tconst) WHERE r.averageRating IS NOT NULL
)
SELECT genre, decade, titleType, count(*) AS titles, CAST(sum(averageRating) AS DOUBLE) / count(*) AS avg_rating
FROM (
    SELECT DISTINCT tconst, unnest(genres) AS genre, decade, titleType, averageRating FROM rated_titles
    UNION ALL SELECT tconst, NULL, decade, titleType, averageRating FROM rated_titles
)
GROUP BY GROUPING SETS ((genre, decade, titleType), (genre, decade), (genre, titleType), (genre))
HAVING grouping(decade) = 1 OR decade IS NOT NULL
"""
