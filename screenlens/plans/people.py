"""Queries about people: actors, directors and writers.

Credits are skewed: one person can hold a large share of all credits and one
director sits on many crews.  The queries therefore aggregate per person id
first (Spark combines map-side before the shuffle) and join names to the small
aggregated result, so no join sees the hot id more than once per partition.
Set-style questions (distinct titles per person, semi-joins) use the cleaned
tables with exact repeats kept, which skips a de-duplication shuffle.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.functions.columns import (
    bucket,
    hundredths_half_up,
    is_actor,
    mean_rating,
    shortest_decimal,
    tenths,
    two_decimals,
)
from screenlens.operators.lineage import cut_lineage
from screenlens.operators.ranking import first_per_group, positions, top_k
from screenlens.operators.skew import join_in_parts
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL, rated, voted

MOVIE = "movie"


def _with_names(counts: DataFrame, names: DataFrame, id_col: str, how: str = "left") -> DataFrame:
    """Attach ``primaryName`` to one-row-per-person results."""
    people = names.select(F.col("nconst").alias(id_col), "primaryName")
    return counts.join(people, id_col, how)


def _actor_credits(principals: DataFrame) -> DataFrame:
    return principals.where(is_actor("category"))


# --------------------------------------------------------------------------
# Actors in low-rated popular titles


def actors_in_popular_flops(
    ratings: DataFrame, principals: DataFrame, names: DataFrame, max_rating: float = 5.0, top_n: int = 5000
) -> DataFrame:
    """Distinct low-rated titles per actor among the ``top_n`` most-voted titles.

    The most-voted titles are taken first, then those rated below
    ``max_rating``; the selection has at most ``top_n`` rows and is broadcast.
    """
    top = top_k(voted(ratings), top_n, [F.col("numVotes").desc(), F.col("tconst").asc()])
    flops = top.where(F.col("averageRating") < max_rating).select("tconst")
    counts = (
        _actor_credits(principals)
        .join(F.broadcast(flops), "tconst", "left_semi")
        .groupBy("nconst")
        .agg(F.count_distinct("tconst").alias("film_count"))
    )
    return _with_names(counts, names, "nconst").select("primaryName", "film_count")


def actors_in_popular_flops_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return actors_in_popular_flops(cat.ratings, cat.principals_rowwise, cat.names)


ACTORS_IN_POPULAR_FLOPS_SQL = CLEANED_TABLES_SQL + """
, top AS (SELECT * FROM voted ORDER BY numVotes DESC, tconst ASC LIMIT 5000),
c AS (
    SELECT p.nconst, count(DISTINCT p.tconst) AS film_count
    FROM principals p JOIN top t ON t.tconst = p.tconst
    WHERE t.averageRating < 5.0 AND p.category IN ('actor', 'actress')
    GROUP BY p.nconst
)
SELECT n.primaryName, c.film_count FROM c LEFT JOIN names n ON n.nconst = c.nconst
"""


# --------------------------------------------------------------------------
# Writers of drama series episodes


def top_episode_writers(
    episodes: DataFrame, basics: DataFrame, crew: DataFrame, names: DataFrame, genre: str = "Drama", top_n: int = 10
) -> DataFrame:
    """Writers credited on the most episodes of series of a genre.

    Writer credits are counted per (series, writer) before the join to the
    series, so a series with a huge share of episodes reaches that join as
    one row per writer.
    """
    series = basics.where((F.col("titleType") == "tvSeries") & F.array_contains("genres", genre)).select(
        F.col("tconst").alias("parentTconst")
    )
    per_parent = (
        episodes.select("tconst", "parentTconst")
        .join(crew.select("tconst", "writers"), "tconst")
        .select("parentTconst", F.explode("writers").alias("writer"))
        .groupBy("parentTconst", "writer")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = (
        per_parent.join(series, "parentTconst", "left_semi")
        .groupBy("writer")
        .agg(F.sum("_n").cast("long").alias("episode_count"))
    )
    best = top_k(counts, top_n, [F.col("episode_count").desc(), F.col("writer").asc()])
    return _with_names(best, names, "writer").select("primaryName", "episode_count")


def top_episode_writers_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return top_episode_writers(cat.episodes, cat.basics, cat.crew, cat.names)


TOP_EPISODE_WRITERS_SQL = CLEANED_TABLES_SQL + """
, eps AS (
    SELECT e.tconst FROM episodes e
    WHERE e.parentTconst IN (SELECT tconst FROM basics WHERE titleType = 'tvSeries' AND list_contains(genres, 'Drama'))
),
w AS (SELECT unnest(c.writers) AS writer FROM eps JOIN crew c ON c.tconst = eps.tconst),
top AS (SELECT writer, count(*) AS episode_count FROM w GROUP BY writer ORDER BY episode_count DESC, writer LIMIT 10)
SELECT n.primaryName, top.episode_count FROM top LEFT JOIN names n ON n.nconst = top.writer
"""


# --------------------------------------------------------------------------
# Actors in titles released under many languages


def actors_in_multilingual_titles(
    akas: DataFrame, principals: DataFrame, names: DataFrame, languages_cnt: int = 10
) -> DataFrame:
    """Distinct titles per actor among titles with more than ``languages_cnt`` alias languages."""
    titles = (
        akas.groupBy("titleId")
        .agg(F.count_distinct("language").alias("_langs"))
        .where(F.col("_langs") > languages_cnt)
        .select(F.col("titleId").alias("tconst"))
    )
    counts = (
        _actor_credits(principals)
        .join(titles, "tconst", "left_semi")
        .groupBy("nconst")
        .agg(F.count_distinct("tconst").alias("film_count"))
    )
    return _with_names(counts, names, "nconst").select("primaryName", "film_count")


def actors_in_multilingual_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return actors_in_multilingual_titles(cat.akas_rowwise, cat.principals_rowwise, cat.names)


ACTORS_IN_MULTILINGUAL_TITLES_SQL = CLEANED_TABLES_SQL + """
, t AS (SELECT titleId FROM akas GROUP BY titleId HAVING count(DISTINCT language) > 10),
c AS (
    SELECT p.nconst, count(DISTINCT p.tconst) AS film_count
    FROM principals p WHERE p.category IN ('actor', 'actress') AND p.tconst IN (SELECT titleId FROM t)
    GROUP BY p.nconst
)
SELECT n.primaryName, c.film_count FROM c LEFT JOIN names n ON n.nconst = c.nconst
"""


# --------------------------------------------------------------------------
# Writers of low-rated, much-voted movies


def writers_of_popular_flops(
    ratings: DataFrame,
    basics: DataFrame,
    crew: DataFrame,
    names: DataFrame,
    max_rating: float = 5.0,
    min_votes: int = 10000,
) -> DataFrame:
    """Low-rated, much-voted movies per writer."""
    movies = (
        basics.where(F.col("titleType") == MOVIE)
        .select("tconst")
        .join(
            rated(ratings).where((F.col("averageRating") < max_rating) & (F.col("numVotes") > min_votes)),
            "tconst",
        )
    )
    counts = (
        movies.join(crew.select("tconst", "writers"), "tconst")
        .select(F.explode("writers").alias("writer"))
        .groupBy("writer")
        .agg(F.count(F.lit(1)).alias("film_count"))
    )
    return _with_names(counts, names, "writer").select("primaryName", "film_count")


def writers_of_popular_flops_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return writers_of_popular_flops(cat.ratings, cat.basics, cat.crew, cat.names)


WRITERS_OF_POPULAR_FLOPS_SQL = CLEANED_TABLES_SQL + """
, m AS (
    SELECT b.tconst FROM basics b JOIN rated r ON r.tconst = b.tconst
    WHERE b.titleType = 'movie' AND r.averageRating < 5.0 AND r.numVotes > 10000
),
w AS (SELECT unnest(c.writers) AS writer FROM m JOIN crew c ON c.tconst = m.tconst),
c AS (SELECT writer, count(*) AS film_count FROM w GROUP BY writer)
SELECT n.primaryName, c.film_count FROM c LEFT JOIN names n ON n.nconst = c.writer
"""


# --------------------------------------------------------------------------
# Longest run of consecutive years per writer


def writer_year_streaks(basics: DataFrame, crew: DataFrame, names: DataFrame) -> DataFrame:
    """Each writer's longest run of consecutive years with at least one title.

    Gaps and islands over the distinct (writer, year) pairs: within a run,
    ``year - row_number()`` is constant.  A writer's window holds at most one
    row per calendar year.
    """
    years = (
        crew.select("tconst", F.explode("writers").alias("writer"))
        .join(basics.where(F.col("startYear").isNotNull()).select("tconst", "startYear"), "tconst")
        .select("writer", "startYear")
        .distinct()
    )
    w = Window.partitionBy("writer").orderBy("startYear")
    runs = (
        years.withColumn("_island", F.col("startYear") - F.row_number().over(w))
        .groupBy("writer", "_island")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("writer")
        .agg(F.max("_len").alias("consecutive_years"))
    )
    return _with_names(runs, names, "writer").select("primaryName", "consecutive_years")


def writer_year_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return writer_year_streaks(cat.basics, cat.crew, cat.names)


WRITER_YEAR_STREAKS_SQL = CLEANED_TABLES_SQL + """
, y AS (
    SELECT DISTINCT w.writer, b.startYear
    FROM (SELECT tconst, unnest(writers) AS writer FROM crew) w
    JOIN basics b ON b.tconst = w.tconst
    WHERE b.startYear IS NOT NULL
),
i AS (SELECT writer, startYear - row_number() OVER (PARTITION BY writer ORDER BY startYear) AS island FROM y),
r AS (SELECT writer, max(n) AS consecutive_years FROM (SELECT writer, island, count(*) AS n FROM i GROUP BY writer, island) GROUP BY writer)
SELECT n.primaryName, r.consecutive_years FROM r LEFT JOIN names n ON n.nconst = r.writer
"""


# --------------------------------------------------------------------------
# Professions of people credited on shorts


def professions_in_shorts(basics: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """How often each primary profession occurs among credits on short films.

    Credits are counted per person first, so the join to names sees one row
    per person however many credits that person holds.
    """
    per_person = (
        principals.join(basics.where(F.col("titleType") == "short").select("tconst"), "tconst", "left_semi")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("_credits"))
    )
    return (
        per_person.join(names.select("nconst", "primaryProfession"), "nconst")
        .select(F.explode("primaryProfession").alias("profession"), "_credits")
        .groupBy("profession")
        .agg(F.sum("_credits").cast("long").alias("count"))
    )


def professions_in_shorts_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return professions_in_shorts(cat.basics, cat.principals, cat.names)


PROFESSIONS_IN_SHORTS_SQL = CLEANED_TABLES_SQL + """
SELECT profession, count(*) AS count FROM (
    SELECT unnest(n.primaryProfession) AS profession
    FROM principals p JOIN basics b ON b.tconst = p.tconst JOIN names n ON n.nconst = p.nconst
    WHERE b.titleType = 'short'
) GROUP BY profession
"""


# --------------------------------------------------------------------------
# Directors with the best mean rating


def top_directors(
    basics: DataFrame, ratings: DataFrame, crew: DataFrame, min_votes: int = 1000, top_n: int = 10
) -> DataFrame:
    """The ``top_n`` directors by mean rating over their well-voted movies."""
    movies = (
        basics.where(F.col("titleType") == MOVIE)
        .select("tconst")
        .join(rated(ratings).where(F.col("numVotes") >= min_votes).select("tconst", "averageRating"), "tconst")
    )
    means = (
        movies.join(crew.select("tconst", "directors"), "tconst")
        .select(F.explode("directors").alias("director"), "averageRating")
        .groupBy("director")
        .agg(mean_rating("averageRating").alias("avg_rating"))
    )
    best = top_k(means, top_n, [F.col("avg_rating").desc(), F.col("director").asc()])
    # At most top_n rows reach this window.
    w = Window.orderBy(F.col("avg_rating").desc(), F.col("director").asc())
    return best.select("director", "avg_rating", F.row_number().over(w).cast("int").alias("rank"))


def top_directors_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return top_directors(cat.basics, cat.ratings, cat.crew)


TOP_DIRECTORS_SQL = CLEANED_TABLES_SQL + """
, d AS (
    SELECT unnest(c.directors) AS director, r.averageRating
    FROM basics b JOIN rated r ON r.tconst = b.tconst JOIN crew c ON c.tconst = b.tconst
    WHERE b.titleType = 'movie' AND r.numVotes >= 1000
),
m AS (SELECT director, CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / count(averageRating) / 10 AS avg_rating FROM d GROUP BY director)
SELECT director, avg_rating, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY avg_rating DESC, director ASC) AS rank FROM m
) WHERE rank <= 10
"""


# --------------------------------------------------------------------------
# Prolific actors


def prolific_actors(principals: DataFrame, min_titles: int = 50, top_n: int | None = None) -> DataFrame:
    """Actors with more than ``min_titles`` distinct titles, numbered by count.

    Without ``top_n`` every qualifying person is numbered; the numbering uses
    a range-partitioned sort rather than a single-partition window.
    """
    counts = (
        _actor_credits(principals)
        .groupBy("nconst")
        .agg(F.count_distinct("tconst").alias("film_count"))
        .where(F.col("film_count") > min_titles)
    )
    order = [F.col("film_count").desc(), F.col("nconst").asc()]
    if top_n is not None:
        best = top_k(counts, top_n, order)
        return best.select("nconst", "film_count", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    return positions(counts, order, "_pos").select("nconst", "film_count", F.col("_pos").cast("int").alias("rank"))


def prolific_actors_job(spark: SparkSession, folder: str) -> DataFrame:
    return prolific_actors(Catalog.from_parquet(spark, folder).principals_rowwise)


PROLIFIC_ACTORS_SQL = CLEANED_TABLES_SQL + """
SELECT nconst, film_count, CAST(row_number() OVER (ORDER BY film_count DESC, nconst ASC) AS INTEGER) AS rank
FROM (SELECT nconst, count(DISTINCT tconst) AS film_count FROM principals
      WHERE category IN ('actor', 'actress') GROUP BY nconst HAVING count(DISTINCT tconst) > 50)
"""


# --------------------------------------------------------------------------
# Cast lists in billing order


def ordered_cast(principals: DataFrame, names: DataFrame) -> DataFrame:
    """Per title with actor credits, the actors' names in billing order.

    Credits of people missing from ``names`` are skipped, so a list can be
    empty.  Each title's list is sorted on its own; no global sort is needed.
    ``principals`` may keep exact repeats.
    """
    credits = _actor_credits(principals).select("tconst", "ordering", "nconst")
    named = join_in_parts(credits, names.select("nconst", "primaryName"), "nconst", spread="tconst", how="left")
    entries = F.array_sort(F.collect_set(F.struct("ordering", "nconst", "primaryName")))
    return named.groupBy("tconst").agg(
        F.filter(F.transform(entries, lambda e: e["primaryName"]), lambda n: n.isNotNull()).alias("cast_ordered")
    )


def ordered_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return ordered_cast(cat.principals_rowwise, cat.names)


ORDERED_CAST_SQL = CLEANED_TABLES_SQL + """
SELECT p.tconst,
       COALESCE(list(n.primaryName ORDER BY p.ordering, p.nconst) FILTER (WHERE n.primaryName IS NOT NULL), []) AS cast_ordered
FROM principals p LEFT JOIN names n ON n.nconst = p.nconst
WHERE p.category IN ('actor', 'actress')
GROUP BY p.tconst
"""


# --------------------------------------------------------------------------
# Best director per genre


def best_director_per_genre(
    basics: DataFrame, ratings: DataFrame, crew: DataFrame, names: DataFrame, min_movies: int = 15
) -> DataFrame:
    """Per genre, the director with the best mean movie rating among those with enough movies."""
    rows = (
        basics.where(F.col("titleType") == MOVIE)
        .select("tconst", F.explode("genres").alias("genre"))
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
        .join(crew.select("tconst", F.explode("directors").alias("director")), "tconst")
    )
    stats = (
        rows.groupBy("director", "genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), mean_rating("averageRating").alias("avg_rating"))
        .where(F.col("movie_count") >= min_movies)
    )
    best = first_per_group(
        stats, ["genre"], [-F.col("avg_rating"), F.col("director")], ["director", "avg_rating", "movie_count"]
    )
    return _with_names(best, names, "director").select("primaryName", "genre", "avg_rating", "movie_count")


def best_director_per_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return best_director_per_genre(cat.basics, cat.ratings, cat.crew, cat.names)


BEST_DIRECTOR_PER_GENRE_SQL = CLEANED_TABLES_SQL + """
, r AS (
    SELECT t.genre, d.director, x.averageRating
    FROM (SELECT tconst, unnest(genres) AS genre FROM basics WHERE titleType = 'movie') t
    JOIN rated x ON x.tconst = t.tconst
    JOIN (SELECT tconst, unnest(directors) AS director FROM crew) d ON d.tconst = t.tconst
),
s AS (
    SELECT director, genre, count(*) AS movie_count,
           CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / count(averageRating) / 10 AS avg_rating
    FROM r GROUP BY director, genre HAVING count(*) >= 15
),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, director) AS rn FROM s) WHERE rn = 1)
SELECT n.primaryName, b.genre, b.avg_rating, b.movie_count FROM b LEFT JOIN names n ON n.nconst = b.director
"""


# --------------------------------------------------------------------------
# Actors in the most-voted low-rated movies


def actors_in_most_voted_flops(
    basics: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    max_rating: float = 5.0,
    top_n: int = 500,
) -> DataFrame:
    """Actor credits per person in the ``top_n`` most-voted movies rated below ``max_rating``.

    Unlike ``actors_in_popular_flops`` the rating filter comes first and
    credits are not de-duplicated per title.
    """
    flops = (
        basics.where(F.col("titleType") == MOVIE)
        .select("tconst")
        .join(voted(ratings).where(F.col("averageRating") < max_rating), "tconst")
    )
    top = top_k(flops, top_n, [F.col("numVotes").desc(), F.col("tconst").asc()]).select("tconst")
    # At most top_n titles: a broadcast bounded by the parameter.
    counts = (
        _actor_credits(principals)
        .join(F.broadcast(top), "tconst", "left_semi")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _with_names(counts, names, "nconst", "inner").select("nconst", "primaryName", "count")


def actors_in_most_voted_flops_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return actors_in_most_voted_flops(cat.basics, cat.ratings, cat.principals, cat.names)


ACTORS_IN_MOST_VOTED_FLOPS_SQL = CLEANED_TABLES_SQL + """
, top AS (
    SELECT b.tconst FROM basics b JOIN voted r ON r.tconst = b.tconst
    WHERE b.titleType = 'movie' AND r.averageRating < 5.0
    ORDER BY r.numVotes DESC, b.tconst ASC LIMIT 500
),
c AS (
    SELECT p.nconst, count(*) AS count FROM principals p JOIN top t ON t.tconst = p.tconst
    WHERE p.category IN ('actor', 'actress') GROUP BY p.nconst
)
SELECT c.nconst, n.primaryName, c.count FROM c JOIN names n ON n.nconst = c.nconst
"""


# --------------------------------------------------------------------------
# Director career rating trends


def director_rating_trends(
    crew: DataFrame,
    basics: DataFrame,
    ratings: DataFrame,
    names: DataFrame,
    top_n: int = 10,
    period: int = 5,
    by_id: bool = False,
) -> DataFrame:
    """Mean rating per five-year period of the directors with most rated movies.

    Directors are grouped by name, so namesakes merge; with ``by_id=True``
    they are grouped by person id and ``nconst`` leads each row.  Sums are
    taken per (director id, period) before names are attached; the
    per-(director, period) sums feed several branches, so they are
    checkpointed once.  Each kept director gets a dense grid of periods from
    the earliest to the latest period of all kept directors, so an empty
    period resets the change column.  Returns ``primaryName, film_count,
    period_start, period_label, avg_rating, cell``.
    """
    key = ["nconst", "primaryName"] if by_id else ["primaryName"]
    movies = basics.where(F.col("titleType") == MOVIE).select(
        "tconst", bucket("startYear", period).alias("period_start")
    )
    rows = (
        crew.select("tconst", F.explode("directors").alias("nconst"))
        .join(movies, "tconst")
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
    )
    per_id = rows.groupBy("nconst", "period_start").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(tenths("averageRating")).alias("_t")
    )
    per_key = cut_lineage(
        per_id.join(names.select("nconst", "primaryName"), "nconst")
        .groupBy(*key, "period_start")
        .agg(F.sum("_n").alias("_n"), F.sum("_t").alias("_t"))
    )
    counts = per_key.groupBy(*key).agg(F.sum("_n").cast("long").alias("film_count"))
    kept = top_k(counts, top_n, [F.col("film_count").desc(), *[F.col(k).asc() for k in key]])
    dated = per_key.where(F.col("period_start").isNotNull()).join(kept, key, "left_semi")
    span = dated.agg(F.min("period_start").alias("_lo"), F.max("period_start").alias("_hi"))
    # The grid is (kept directors) x (periods between the bounds): at most top_n rows per period.
    grid = kept.crossJoin(span).select(
        *key,
        "film_count",
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(period))).alias("period_start"),
    )
    cells = grid.join(dated, [*key, "period_start"], "left")
    level = hundredths_half_up(F.col("_t"), F.col("_n") * F.lit(10))
    w = Window.partitionBy(*key).orderBy("period_start")
    with_prev = cells.select(
        *key,
        "film_count",
        "period_start",
        (F.col("_t").cast("double") / F.lit(10.0) / F.col("_n").cast("double")).alias("avg_rating"),
        level.alias("_level"),
    ).withColumn("_prev", F.lag("_level").over(w))
    cell = (
        F.when(F.col("_level").isNull(), F.lit("-"))
        .when(F.col("_prev").isNull(), two_decimals(F.col("_level")))
        .otherwise(shortest_decimal(F.col("_level") - F.col("_prev")))
    )
    label = F.concat(
        F.col("period_start").cast("string"), F.lit("_"), (F.pmod(F.col("period_start"), F.lit(100)) + F.lit(period - 1)).cast("string")
    )
    return with_prev.select(
        *key, "film_count", "period_start", label.alias("period_label"), "avg_rating", cell.alias("cell")
    )


def director_rating_trends_report(trends: DataFrame) -> DataFrame:
    """The wide form: one row per period, one text column per director name.

    Dots are removed from the names used as column headers.  A header that
    equals an earlier one, or ``year``, but for case gets the next free number
    behind it, so every director keeps a column.  The column set depends on the
    data, so Spark runs one small job to find the names.
    """
    names = [row[0] for row in trends.select("primaryName").distinct().orderBy("primaryName").collect()]
    headers, taken = [], {"year"}
    for name in names:
        header = plain = name.replace(".", "")
        number = 1
        while header.lower() in taken:
            number += 1
            header = f"{plain} {number}"
        taken.add(header.lower())
        headers.append(header)
    cells = [F.max(F.when(F.col("primaryName") == name, F.col("cell"))) for name in names]
    labelled = F.first("period_label")
    wide = trends.groupBy("period_start").agg(*[c.alias(f"_{i}") for i, c in enumerate([labelled, *cells])])
    return wide.orderBy("period_start").drop("period_start").toDF("year", *headers)


def director_rating_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return director_rating_trends(cat.crew, cat.basics, cat.ratings, cat.names)


DIRECTOR_RATING_TRENDS_SQL = CLEANED_TABLES_SQL + """
, rows AS (
    SELECT d.nconst, CAST(floor(b.startYear / 5) * 5 AS INTEGER) AS period_start, r.averageRating
    FROM (SELECT tconst, unnest(directors) AS nconst FROM crew) d
    JOIN basics b ON b.tconst = d.tconst AND b.titleType = 'movie'
    JOIN rated r ON r.tconst = d.tconst
),
named AS (SELECT n.primaryName, rows.* FROM rows JOIN names n ON n.nconst = rows.nconst),
kept AS (
    SELECT primaryName, count(*) AS film_count FROM named GROUP BY primaryName
    ORDER BY film_count DESC, primaryName ASC LIMIT 10
),
cells AS (
    SELECT primaryName, period_start, count(*) AS n, CAST(sum(averageRating * 10) AS BIGINT) AS t
    FROM named WHERE period_start IS NOT NULL AND primaryName IN (SELECT primaryName FROM kept)
    GROUP BY primaryName, period_start
),
span AS (SELECT min(period_start) AS lo, max(period_start) AS hi FROM cells),
grid AS (
    SELECT k.primaryName, k.film_count, CAST(g.p AS INTEGER) AS period_start
    FROM kept k, span, generate_series(span.lo, span.hi, 5) AS g(p)
),
lv AS (
    SELECT g.primaryName, g.film_count, g.period_start,
           CAST(c.t AS DOUBLE) / 10.0 / c.n AS avg_rating,
           (200 * c.t + 10 * c.n) // (20 * c.n) AS level
    FROM grid g LEFT JOIN cells c ON c.primaryName = g.primaryName AND c.period_start = g.period_start
),
pv AS (SELECT *, lag(level) OVER (PARTITION BY primaryName ORDER BY period_start) AS prev FROM lv)
SELECT primaryName, film_count, period_start,
       CAST(period_start AS VARCHAR) || '_' || CAST(period_start % 100 + 4 AS VARCHAR) AS period_label,
       avg_rating,
       CASE WHEN level IS NULL THEN '-'
            WHEN prev IS NULL THEN CAST(level // 100 AS VARCHAR) || '.' || lpad(CAST(level % 100 AS VARCHAR), 2, '0')
            ELSE (CASE WHEN level - prev < 0 THEN '-' ELSE '' END) || CAST(abs(level - prev) // 100 AS VARCHAR) || '.' ||
                 (CASE WHEN abs(level - prev) % 10 = 0 THEN CAST(abs(level - prev) % 100 // 10 AS VARCHAR)
                       ELSE lpad(CAST(abs(level - prev) % 100 AS VARCHAR), 2, '0') END)
       END AS cell
FROM pv
"""


# --------------------------------------------------------------------------
# Actor pairs


def actor_pairs(basics: DataFrame, principals: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of actors who share at least ``min_shared`` movies.

    Only actors with at least ``min_shared`` movies can be in such a pair, so
    the others are removed before the self-join on the movie.  The remaining
    pairs are generated per movie among its qualifying actors only.
    """
    cast = (
        _actor_credits(principals)
        .join(basics.where(F.col("titleType") == MOVIE).select("tconst"), "tconst", "left_semi")
        .select("tconst", "nconst")
        .distinct()
    )
    frequent = cast.groupBy("nconst").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= min_shared)
    # Both sides of the self-join read this table; checkpoint it once.
    cast = cut_lineage(cast.join(frequent.select("nconst"), "nconst", "left_semi"))
    a = cast.select("tconst", F.col("nconst").alias("nconst_a"))
    b = cast.select("tconst", F.col("nconst").alias("nconst_b"))
    return (
        a.join(b, "tconst")
        .where(F.col("nconst_a") < F.col("nconst_b"))
        .groupBy("nconst_a", "nconst_b")
        .agg(F.count(F.lit(1)).alias("shared_movies"))
        .where(F.col("shared_movies") >= min_shared)
    )


def actor_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return actor_pairs(cat.basics, cat.principals_rowwise)


ACTOR_PAIRS_SQL = CLEANED_TABLES_SQL + """
, c AS (
    SELECT DISTINCT p.tconst, p.nconst FROM principals p JOIN basics b ON b.tconst = p.tconst
    WHERE b.titleType = 'movie' AND p.category IN ('actor', 'actress')
)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_movies
FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst HAVING count(*) >= 3
"""


# --------------------------------------------------------------------------
# Actors in highly rated action movies


def frequent_action_actors(
    basics: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    genre: str = "Action",
    min_rating: float = 8.0,
    min_votes: int = 5000,
    min_movies: int = 2,
) -> DataFrame:
    """Actors in at least ``min_movies`` highly rated, well-voted movies of a genre."""
    movies = (
        basics.where((F.col("titleType") == MOVIE) & F.array_contains("genres", genre))
        .select("tconst")
        .join(
            rated(ratings).where((F.col("averageRating") > min_rating) & (F.col("numVotes") >= min_votes)),
            "tconst",
        )
        .select("tconst")
    )
    counts = (
        _actor_credits(principals)
        .join(movies, "tconst", "left_semi")
        .groupBy("nconst")
        .agg(F.count_distinct("tconst").alias("movie_count"))
        .where(F.col("movie_count") >= min_movies)
    )
    return _with_names(counts, names, "nconst").select("nconst", "primaryName", "movie_count")


def frequent_action_actors_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return frequent_action_actors(cat.basics, cat.ratings, cat.principals_rowwise, cat.names)


FREQUENT_ACTION_ACTORS_SQL = CLEANED_TABLES_SQL + """
, m AS (
    SELECT b.tconst FROM basics b JOIN rated r ON r.tconst = b.tconst
    WHERE b.titleType = 'movie' AND list_contains(b.genres, 'Action') AND r.averageRating > 8.0 AND r.numVotes >= 5000
),
c AS (
    SELECT p.nconst, count(DISTINCT p.tconst) AS movie_count FROM principals p
    WHERE p.category IN ('actor', 'actress') AND p.tconst IN (SELECT tconst FROM m)
    GROUP BY p.nconst HAVING count(DISTINCT p.tconst) >= 2
)
SELECT c.nconst, n.primaryName, c.movie_count FROM c LEFT JOIN names n ON n.nconst = c.nconst
"""


# --------------------------------------------------------------------------
# Last year's best titles by recently active directors and writers


def last_year_best_by_active_creators(
    basics: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    as_of_year: int | None = None,
    active_years: int = 5,
    min_votes: int = 1000,
    top_n: int = 10,
) -> DataFrame:
    """Last year's best-rated titles whose crew has recently active creators.

    Last year is ``as_of_year - 1``.  A director or writer is active when
    credited (in the same role) on another title that started in the
    ``active_years`` years before last year.  A title qualifies when it started
    last year, has at least ``min_votes`` votes and at least one active director
    and one active writer.  The best ``top_n`` by rating, then votes, then id.
    """
    year = _current_year() if as_of_year is None else as_of_year
    last = year - 1
    dated = basics.where(F.col("startYear").isNotNull()).select("tconst", "primaryTitle", "startYear")
    roles = crew.select(
        "tconst", F.explode(F.array_distinct(F.concat(
            F.transform(F.coalesce("directors", F.array()), lambda d: F.struct(F.lit("director").alias("role"), d.alias("person"))),
            F.transform(F.coalesce("writers", F.array()), lambda w: F.struct(F.lit("writer").alias("role"), w.alias("person"))),
        ))).alias("r")
    ).select("tconst", "r.role", "r.person")
    recent = (
        roles.join(dated.where((F.col("startYear") >= last - active_years) & (F.col("startYear") < last)), "tconst")
        .select("role", "person")
        .distinct()
    )
    candidates = dated.where(F.col("startYear") == last).join(
        rated(ratings).where(F.col("numVotes") >= min_votes), "tconst"
    )
    active = (
        roles.join(candidates.select("tconst"), "tconst", "left_semi")
        .join(recent, ["role", "person"], "left_semi")
        .groupBy("tconst")
        .agg(
            F.count_if(F.col("role") == "director").alias("active_directors"),
            F.count_if(F.col("role") == "writer").alias("active_writers"),
        )
        .where((F.col("active_directors") > 0) & (F.col("active_writers") > 0))
    )
    best = top_k(
        candidates.join(active, "tconst"),
        top_n,
        [F.col("averageRating").desc(), F.col("numVotes").desc(), F.col("tconst").asc()],
    )
    return best.select(
        "tconst", "primaryTitle", "startYear", "averageRating", "numVotes", "active_directors", "active_writers"
    )


def _current_year() -> int:
    import datetime

    return datetime.date.today().year


def last_year_best_by_active_creators_job(spark: SparkSession, folder: str) -> DataFrame:
    from screenlens.plans.regions import AS_OF_YEAR

    cat = Catalog.from_parquet(spark, folder)
    return last_year_best_by_active_creators(cat.basics, cat.ratings, cat.crew, as_of_year=AS_OF_YEAR)


LAST_YEAR_BEST_BY_ACTIVE_CREATORS_SQL = CLEANED_TABLES_SQL + """
, roles AS (
    SELECT DISTINCT tconst, 'director' AS role, unnest(directors) AS person FROM crew WHERE directors IS NOT NULL
    UNION
    SELECT DISTINCT tconst, 'writer' AS role, unnest(writers) AS person FROM crew WHERE writers IS NOT NULL
),
recent AS (
    SELECT DISTINCT r.role, r.person FROM roles r JOIN basics b ON b.tconst = r.tconst
    WHERE b.startYear >= 2024 - 5 AND b.startYear < 2024
),
cand AS (
    SELECT b.tconst, b.primaryTitle, b.startYear, x.averageRating, x.numVotes
    FROM basics b JOIN rated x ON x.tconst = b.tconst WHERE b.startYear = 2024 AND x.numVotes >= 1000
),
act AS (
    SELECT r.tconst, count(*) FILTER (WHERE r.role = 'director') AS active_directors,
           count(*) FILTER (WHERE r.role = 'writer') AS active_writers
    FROM roles r JOIN recent USING (role, person) WHERE r.tconst IN (SELECT tconst FROM cand)
    GROUP BY r.tconst
)
SELECT c.tconst, c.primaryTitle, c.startYear, c.averageRating, c.numVotes, a.active_directors, a.active_writers
FROM cand c JOIN act a ON a.tconst = c.tconst
WHERE a.active_directors > 0 AND a.active_writers > 0
ORDER BY c.averageRating DESC, c.numVotes DESC, c.tconst LIMIT 10
"""


def director_rating_trends_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide director report: one row per period, one column per director."""
    return director_rating_trends_report(director_rating_trends_job(spark, folder))
