"""Cleaning transforms: raw export tables to typed, analysis-ready tables.

Each ``clean_*`` function takes a raw DataFrame (from TSV or Parquet, with the
raw schema of ``screenlens.sources.schemas``) and returns the cleaned table.
They are lazy and row-wise apart from removing exact repeats:

* Tables whose key is unique in the export (titles, ratings, crews, people)
  need no de-duplication, so they cost no shuffle and filters on them reach
  the Parquet scan.
* Aliases, credits and episodes can repeat a whole row.  In the export a key
  that repeats always repeats the whole row, so the short columns are grouped
  on and long free text (alias titles, character lists) is carried with
  ``first``: Spark prunes the text when a query does not read it, and query
  filters on the grouped columns reach the Parquet scan.
* A title has some dozens of aliases at most and few rows are copies, so
  aliases are shuffled once by title; counting per title and joining other
  tables on the title then need no further shuffle of them.  Credits are
  grouped on all columns, which spreads a hot person over many tasks.

The reference SQL at the bottom states the same rules for DuckDB; the queries'
SQL builds on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.functions.columns import is_missing, is_present, plain_int, split_list
from screenlens.sources.schemas import MISSING

UNKNOWN = "Unknown"
UNKNOWN_LOWER = "unknown"

# Parameters of the episode cleaning: largest plausible season and episode number.
MAX_SEASON = 259
MAX_EPISODE = 15762

# Plausible runtime limit in minutes for each title type.
RUNTIME_LIMITS: dict[str, int] = {
    "short": 30,
    "tvShort": 30,
    "tvSeries": 60,
    "tvMiniSeries": 60,
    "tvEpisode": 60,
    "video": 100,
    "videoGame": 150,
    "movie": 180,
    "tvMovie": 180,
    "tvSpecial": 180,
}


def filter_by_values(df: DataFrame, column: str, values, invert: bool = False) -> DataFrame:
    """Allow-list (or, with ``invert``, deny-list) filter on one column.

    A NULL value passes in neither mode.
    """
    values = list(values)
    c = F.col(column)
    member = c.isin(*values) if values else F.lit(False)
    cond = c.isNotNull() & (~member if invert else member)
    return df.where(cond)


def normalize_missing(df: DataFrame, token: str = MISSING, fill: dict[str, str] | None = None) -> DataFrame:
    """Replace text cells exactly equal to ``token`` with NULL, then fill columns.

    ``fill`` maps column names to the value their NULL cells take.  Non-text
    columns are unchanged; no row is dropped or merged.
    """
    fill = {"region": UNKNOWN, "language": UNKNOWN} if fill is None else fill
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "string":
            c = F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)
            if f.name in fill:
                c = F.coalesce(c, F.lit(fill[f.name]))
        cols.append(c.alias(f.name))
    return df.select(cols)


def require_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the job if any of ``columns`` is NULL, naming the column.

    Each check belongs to its column, so a query that does not read the column
    does not pay for the check either.
    """
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL value in required column {c}"))).otherwise(F.col(c))
            for c in columns
        }
    )


def runtime_limit(title_type: str | Column = "titleType", limits: dict[str, int] | None = None) -> Column:
    """The runtime limit of a title's type, NULL for types without one."""
    limits = RUNTIME_LIMITS if limits is None else limits
    pairs = []
    for k, v in limits.items():
        pairs += [F.lit(k), F.lit(int(v))]
    lookup = F.create_map(*pairs)
    t = F.col(title_type) if isinstance(title_type, str) else title_type
    return F.try_element_at(lookup, t)


def filter_by_group_limit(
    df: DataFrame, group: str = "titleType", value: str = "runtimeMinutes", limits: dict[str, int] | None = None
) -> DataFrame:
    """Rows whose ``value`` is at most the limit of their ``group``.

    NULL values and groups without a limit are dropped.
    """
    return df.where(F.col(value) <= runtime_limit(group, limits))


def clean_title_basics(raw: DataFrame) -> DataFrame:
    """Typed years and runtime, genre list, sound adult flags, no junk titles."""
    keep = (
        F.col("isAdult").isin(0, 1)
        & ~F.col("primaryTitle").isin("0", "1")
        & ~F.col("originalTitle").isin("0", "1")
        & is_present("genres")
    )
    return raw.where(keep).select(
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        F.col("isAdult").cast("int").alias("isAdult"),
        plain_int("startYear").alias("startYear"),
        plain_int("endYear").alias("endYear"),
        plain_int("runtimeMinutes").alias("runtimeMinutes"),
        F.split("genres", ",").alias("genres"),
    )


def clean_title_ratings(raw: DataFrame) -> DataFrame:
    """Ratings as one-decimal decimals, votes as int; no row dropped."""
    return raw.select(
        "tconst",
        F.col("averageRating").try_cast("decimal(3,1)").alias("averageRating"),
        F.col("numVotes").cast("int").alias("numVotes"),
    )


def rated(ratings: DataFrame) -> DataFrame:
    """The rows with a rating, for queries that need no vote counts."""
    return ratings.where(F.col("averageRating").isNotNull())


def voted(ratings: DataFrame) -> DataFrame:
    """The rows with a rating and a vote count, for queries that rank by or add up both."""
    return rated(ratings).where(F.col("numVotes").isNotNull())


def clean_title_akas(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Aliases with known-or-'Unknown' region and language.

    A missing id, order or title fails the job when a query reads that column.
    With ``dedupe=False`` exact repeats stay: for set-style uses (semi and anti
    joins, distinct counts, sets of values) they cannot change the result, and
    skipping the de-duplication lets filters reach the scan.
    """
    unknown = F.lit(UNKNOWN)
    marked = raw.where(F.col("isOriginalTitle").isNotNull())
    akas = require_not_null(marked, ["titleId", "ordering", "title"]).select(
        "titleId",
        "ordering",
        "title",
        F.when(is_present("region"), F.col("region")).otherwise(unknown).alias("region"),
        F.when(is_present("language"), F.col("language")).otherwise(unknown).alias("language"),
        "isOriginalTitle",
    )
    if not dedupe:
        return akas
    key = ["titleId", "ordering", "region", "language", "isOriginalTitle"]
    # A given number of parts: by their few bytes in a shuffle, repetitive rows would be put together in too large ones.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = akas.repartition(parts, "titleId").groupBy(*key).agg(F.first("title").alias("title"))
    return rows.select(akas.columns)


def add_country(akas: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country name of each alias region; a region without one keeps its code.

    ``countries`` is the ISO region lookup (``region_code``, ``country_name``).
    Its keys are two-letter codes, so it holds at most 26 * 26 = 676 rows and
    is broadcast.
    """
    lookup = F.broadcast(countries.select(F.col("region_code").alias("_code"), F.col("country_name").alias("_name")))
    return akas.join(lookup, akas["region"] == lookup["_code"], "left").select(
        *akas.columns, F.coalesce(F.col("_name"), F.col("region")).alias("country")
    )


def clean_title_principals(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Credits without the job column; missing character lists become 'unknown'.

    ``dedupe=False`` keeps exact repeats, for set-style uses as with aliases.
    """
    credits = raw.select(
        "tconst",
        "ordering",
        "nconst",
        "category",
        F.when(is_missing("characters"), F.lit(UNKNOWN_LOWER)).otherwise(F.col("characters")).alias("characters"),
    )
    if dedupe:
        credits = credits.groupBy("tconst", "ordering", "nconst", "category").agg(
            F.first("characters").alias("characters")
        )
    return credits


def clean_title_crew(raw: DataFrame) -> DataFrame:
    """Directors and writers as arrays of person ids; rows with neither dropped."""
    return raw.where(is_present("directors") | is_present("writers")).select(
        "tconst", split_list("directors").alias("directors"), split_list("writers").alias("writers")
    )


def clean_title_episode(
    raw: DataFrame, max_season: int = MAX_SEASON, max_episode: int = MAX_EPISODE, dedupe: bool = True
) -> DataFrame:
    """Complete episode rows with plausible season and episode numbers."""
    episodes = raw.where(
        F.col("tconst").isNotNull()
        & F.col("parentTconst").isNotNull()
        & (F.col("parentTconst") != F.lit(MISSING))
        & (F.col("seasonNumber") <= max_season)
        & (F.col("episodeNumber") <= max_episode)
    )
    return episodes.distinct() if dedupe else episodes


def clean_name_basics(raw: DataFrame) -> DataFrame:
    """People with a name and some profession or known title; lists split."""
    name = F.when(is_present("primaryName"), F.col("primaryName"))
    prof = split_list("primaryProfession")
    known = split_list("knownForTitles")
    unknown = F.array(F.lit(UNKNOWN_LOWER))
    return raw.where(name.isNotNull() & (is_present("primaryProfession") | is_present("knownForTitles"))).select(
        "nconst",
        F.col("primaryName"),
        F.coalesce(prof, unknown).alias("primaryProfession"),
        F.coalesce(known, unknown).alias("knownForTitles"),
    )


# DuckDB statement of the cleaning rules, as common table expressions over the
# raw tables.  Queries' reference SQL appends a SELECT to it.
CLEANED_TABLES_SQL = r"""
WITH basics AS (
    SELECT tconst, titleType, primaryTitle, originalTitle, CAST(isAdult AS INTEGER) AS isAdult,
           CASE WHEN regexp_full_match(startYear, '[0-9]+') THEN TRY_CAST(startYear AS INTEGER) END AS startYear,
           CASE WHEN regexp_full_match(endYear, '[0-9]+') THEN TRY_CAST(endYear AS INTEGER) END AS endYear,
           CASE WHEN regexp_full_match(runtimeMinutes, '[0-9]+') THEN TRY_CAST(runtimeMinutes AS INTEGER) END AS runtimeMinutes,
           string_split(genres, ',') AS genres
    FROM (SELECT DISTINCT * FROM title_basics)
    WHERE isAdult IN (0, 1)
      AND primaryTitle NOT IN ('0', '1') AND originalTitle NOT IN ('0', '1')
      AND genres IS NOT NULL AND genres <> '\N'
),
ratings AS (
    SELECT DISTINCT tconst, CAST(averageRating AS DECIMAL(3,1)) AS averageRating, numVotes FROM title_ratings
),
akas AS (
    SELECT a.titleId, a.ordering, a.title, a.region, a.language, a.isOriginalTitle,
           COALESCE(c.country_name, a.region) AS country
    FROM (
        SELECT DISTINCT titleId, ordering, title,
               CASE WHEN region IS NULL OR region = '\N' THEN 'Unknown' ELSE region END AS region,
               CASE WHEN language IS NULL OR language = '\N' THEN 'Unknown' ELSE language END AS language,
               isOriginalTitle
        FROM (SELECT DISTINCT * FROM title_akas)
        WHERE isOriginalTitle IS NOT NULL
    ) a
    LEFT JOIN country_codes c ON a.region = c.region_code
),
principals AS (
    SELECT DISTINCT tconst, ordering, nconst, category,
           CASE WHEN characters IS NULL OR characters = '\N' THEN 'unknown' ELSE characters END AS characters
    FROM (SELECT DISTINCT * FROM title_principals)
),
crew AS (
    SELECT tconst,
           CASE WHEN directors IS NULL OR directors = '\N' THEN NULL ELSE string_split(directors, ',') END AS directors,
           CASE WHEN writers IS NULL OR writers = '\N' THEN NULL ELSE string_split(writers, ',') END AS writers
    FROM (SELECT DISTINCT * FROM title_crew)
    WHERE NOT ((directors IS NULL OR directors = '\N') AND (writers IS NULL OR writers = '\N'))
),
episodes AS (
    SELECT DISTINCT tconst, parentTconst, seasonNumber, episodeNumber
    FROM title_episode
    WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL AND parentTconst <> '\N'
      AND seasonNumber IS NOT NULL AND episodeNumber IS NOT NULL
      AND seasonNumber <= 259 AND episodeNumber <= 15762
),
names AS (
    SELECT nconst, primaryName,
           CASE WHEN primaryProfession IS NULL OR primaryProfession = '\N' THEN ['unknown']
                ELSE string_split(primaryProfession, ',') END AS primaryProfession,
           CASE WHEN knownForTitles IS NULL OR knownForTitles = '\N' THEN ['unknown']
                ELSE string_split(knownForTitles, ',') END AS knownForTitles
    FROM (SELECT DISTINCT * FROM name_basics)
    WHERE primaryName IS NOT NULL AND primaryName <> '\N'
      AND NOT ((primaryProfession IS NULL OR primaryProfession = '\N')
               AND (knownForTitles IS NULL OR knownForTitles = '\N'))
),
rated AS (SELECT * FROM ratings WHERE averageRating IS NOT NULL),
voted AS (SELECT * FROM rated WHERE numVotes IS NOT NULL)
"""

CLEAN_TITLE_BASICS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM basics"
CLEAN_TITLE_RATINGS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM ratings"
CLEAN_TITLE_AKAS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM akas"
CLEAN_TITLE_PRINCIPALS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM principals"
CLEAN_TITLE_CREW_SQL = CLEANED_TABLES_SQL + "SELECT * FROM crew"
CLEAN_TITLE_EPISODE_SQL = CLEANED_TABLES_SQL + "SELECT * FROM episodes"
CLEAN_NAME_BASICS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM names"


def _catalog(spark, folder):
    from screenlens.plans.catalog import Catalog

    return Catalog.from_parquet(spark, folder)


def clean_title_basics_job(spark, folder: str) -> DataFrame:
    return _catalog(spark, folder).basics


def clean_title_ratings_job(spark, folder: str) -> DataFrame:
    return _catalog(spark, folder).ratings


def clean_title_akas_job(spark, folder: str) -> DataFrame:
    return _catalog(spark, folder).cleaned("title_akas")


def clean_title_principals_job(spark, folder: str) -> DataFrame:
    return _catalog(spark, folder).principals


def clean_title_crew_job(spark, folder: str) -> DataFrame:
    return _catalog(spark, folder).crew


def clean_title_episode_job(spark, folder: str) -> DataFrame:
    return _catalog(spark, folder).episodes


def clean_name_basics_job(spark, folder: str) -> DataFrame:
    return _catalog(spark, folder).names
