"""Queries about regions and languages of title aliases.

Aliases fan out: a title has up to dozens of alias rows and several in one
region.  Queries that count alias rows against other rows (credits, ratings)
first count aliases per (title, region) or (title, language) and multiply
counts after the join, instead of joining row to row.

Windows per region would put a large region in one task, so ranks and
quartiles use the skew-safe operators of ``screenlens.operators.ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.columns import bucket, is_actor, mean_rating, tenths
from screenlens.operators.ranking import ntile_in_groups, rank_by_counts, top_k, top_k_per_group
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL, UNKNOWN, rated

# Reports run from a catalog folder are pinned to this as-of year so that a
# rerun gives the same rows whatever the date; the query functions default to
# the current year.
AS_OF_YEAR = 2025


def _current_year() -> int:
    import datetime

    return datetime.date.today().year


def _known_region(akas: DataFrame) -> DataFrame:
    return akas.where(F.col("region") != UNKNOWN)


def _aliases_per_title_region(akas: DataFrame) -> DataFrame:
    return (
        _known_region(akas)
        .groupBy(F.col("titleId").alias("tconst"), "region")
        .agg(F.count(F.lit(1)).alias("_aliases"))
    )


# --------------------------------------------------------------------------
# Actor and region appearances


def _of_titles(titles: DataFrame, rows: DataFrame, key: list[str], copies: bool) -> DataFrame:
    """The rows of ``titles``, without repeats of ``key`` if ``rows`` may still hold ``copies``.

    Looking for copies only among the rows that are left, in as many parts as
    ``spark.sql.shuffle.partitions`` says, keeps the memory of a task small.
    Copies share the order number, so later steps, which go by title or person,
    shuffle anew and no task holds the memory of all steps.
    """
    kept = rows.join(titles.select("tconst"), "tconst", "left_semi")
    if not copies:
        return kept
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return kept.repartition(parts, "tconst", "ordering").dropDuplicates(key)


def _credits_and_aliases(
    titles: DataFrame, akas: DataFrame, principals: DataFrame, copies: bool
) -> tuple[DataFrame, DataFrame]:
    """Actor credits of ``titles``, and the number of their aliases per (title, region)."""
    credits = _of_titles(
        titles, principals.where(is_actor("category")), ["tconst", "ordering", "nconst", "category"], copies
    )
    aliases = _of_titles(
        titles,
        _known_region(akas).withColumnRenamed("titleId", "tconst"),
        ["tconst", "ordering", "region", "language", "isOriginalTitle"],
        copies,
    )
    return credits.select("tconst", "nconst"), aliases.groupBy("tconst", "region").agg(F.count(F.lit(1)).alias("_aliases"))


def _actor_region_appearances(
    titles: DataFrame, akas: DataFrame, principals: DataFrame, names: DataFrame, by_id: bool, copies: bool
) -> DataFrame:
    """Alias-row x actor-credit pairs per (name, region), counted without expanding the aliases.

    Names are attached only to the (person, region) totals, so a person with a
    large share of all credits reaches the name join once per region, not once
    per title.
    """
    credits, aliases = _credits_and_aliases(titles, akas, principals, copies)
    per_person = credits.join(aliases, "tconst").groupBy("nconst", "region").agg(F.sum("_aliases").alias("_pairs"))
    named = per_person.join(names.select("nconst", "primaryName"), "nconst")
    if by_id:
        return named.select("nconst", "primaryName", "region", F.col("_pairs").cast("long").alias("appearances"))
    return named.groupBy("primaryName", "region").agg(F.sum("_pairs").cast("long").alias("appearances"))


def blockbuster_actors_by_region(
    akas: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    top_n: int = 100,
    min_rating: float = 8.0,
    min_votes: int = 1_000_000,
    by_id: bool = False,
    copies: bool = False,
) -> DataFrame:
    """Top actor and region pairs by appearances in aliases of blockbuster titles.

    Blockbusters are rated above ``min_rating`` with more than ``min_votes``
    votes.  Each (alias row in a known region, actor credit) pair of a title
    counts once.  People are grouped by name, so namesakes merge; with
    ``by_id=True`` they are grouped by person id and ``nconst`` leads the row.
    With ``copies=True``, exact repeats in ``akas`` and ``principals`` count once.
    """
    titles = rated(ratings).where(
        (F.col("averageRating") > min_rating) & (F.col("numVotes") > min_votes)
    ).select("tconst")
    pairs = _actor_region_appearances(titles, akas, principals, names, by_id, copies)
    key = "nconst" if by_id else "primaryName"
    out = top_k(pairs, top_n, [F.col("appearances").desc(), F.col(key).asc(), F.col("region").asc()])
    return out.select(*(["nconst"] if by_id else []), "primaryName", "region", "appearances")


def high_rated_actors_by_region(
    akas: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    min_rating: float = 7.5,
    by_id: bool = False,
    copies: bool = False,
) -> DataFrame:
    """All actor and region pairs by appearances in aliases of titles rated at least ``min_rating``.

    Namesakes merge unless ``by_id=True``, which keeps one row per person id.
    With ``copies=True``, exact repeats in ``akas`` and ``principals`` count once.
    """
    titles = rated(ratings).where(F.col("averageRating") >= min_rating).select("tconst")
    # These are too many titles to broadcast; hashing them spares sorting all credits and aliases.
    pairs = _actor_region_appearances(titles.hint("shuffle_hash"), akas, principals, names, by_id, copies)
    return pairs.select(
        *(["nconst"] if by_id else []), F.col("primaryName").alias("actor_name"), "region", "appearances"
    )


def blockbuster_actors_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return blockbuster_actors_by_region(cat.akas_rowwise, cat.ratings, cat.principals_rowwise, cat.names, copies=True)


def high_rated_actors_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return high_rated_actors_by_region(cat.akas_rowwise, cat.ratings, cat.principals_rowwise, cat.names, copies=True)


BLOCKBUSTER_ACTORS_BY_REGION_SQL = CLEANED_TABLES_SQL + """
, t AS (SELECT tconst FROM rated WHERE averageRating > 8.0 AND numVotes > 1000000)
SELECT n.primaryName, a.region, count(*) AS appearances
FROM t JOIN akas a ON a.titleId = t.tconst
JOIN principals p ON p.tconst = t.tconst
JOIN names n ON n.nconst = p.nconst
WHERE a.region <> 'Unknown' AND p.category IN ('actor', 'actress')
GROUP BY n.primaryName, a.region
ORDER BY appearances DESC, n.primaryName ASC, a.region ASC LIMIT 100
"""
HIGH_RATED_ACTORS_BY_REGION_SQL = CLEANED_TABLES_SQL + """
, t AS (SELECT tconst FROM rated WHERE averageRating >= 7.5)
SELECT n.primaryName AS actor_name, a.region, count(*) AS appearances
FROM t JOIN akas a ON a.titleId = t.tconst
JOIN principals p ON p.tconst = t.tconst
JOIN names n ON n.nconst = p.nconst
WHERE a.region <> 'Unknown' AND p.category IN ('actor', 'actress')
GROUP BY n.primaryName, a.region
"""


# --------------------------------------------------------------------------
# Actors by person and region


def blockbuster_actors_by_person(
    akas: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    min_rating: float = 7.5,
    blockbuster_rating: float = 8.0,
    blockbuster_votes: int = 1_000_000,
    copies: bool = False,
) -> DataFrame:
    """Appearances of each actor per region, in high-rated titles and in the blockbusters among them.

    Counts (alias row, actor credit) pairs as ``high_rated_actors_by_region``
    does, but per person id, so namesakes stay apart.  ``copies`` is as there.
    """
    big = (F.col("averageRating") > blockbuster_rating) & (F.col("numVotes") > blockbuster_votes)
    titles = (
        rated(ratings)
        .where(F.col("averageRating") >= min_rating)
        .select("tconst", F.coalesce(big, F.lit(False)).alias("_big"))
    )
    # Too many titles to broadcast, as in ``high_rated_actors_by_region``.
    titles = titles.hint("shuffle_hash")
    credits, aliases = _credits_and_aliases(titles, akas, principals, copies)
    counts = (
        credits.join(aliases, "tconst")
        .join(titles, "tconst")
        .groupBy("nconst", "region")
        .agg(
            F.sum("_aliases").alias("high_rated_appearances"),
            F.sum(F.when(F.col("_big"), F.col("_aliases")).otherwise(0)).alias("blockbuster_appearances"),
        )
    )
    return counts.join(names.select("nconst", "primaryName"), "nconst").select(
        "nconst", "primaryName", "region", "high_rated_appearances", "blockbuster_appearances"
    )


def blockbuster_actors_by_person_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return blockbuster_actors_by_person(cat.akas_rowwise, cat.ratings, cat.principals_rowwise, cat.names, copies=True)


BLOCKBUSTER_ACTORS_BY_PERSON_SQL = CLEANED_TABLES_SQL + """
SELECT n.nconst, n.primaryName, a.region, count(*) AS high_rated_appearances,
       count(*) FILTER (WHERE t.averageRating > 8.0 AND t.numVotes > 1000000) AS blockbuster_appearances
FROM rated t JOIN akas a ON a.titleId = t.tconst
JOIN principals p ON p.tconst = t.tconst
JOIN names n ON n.nconst = p.nconst
WHERE t.averageRating >= 7.5 AND a.region <> 'Unknown' AND p.category IN ('actor', 'actress')
GROUP BY n.nconst, n.primaryName, a.region
"""


def actor_rating_effect_by_region(
    akas: DataFrame,
    ratings: DataFrame,
    principals: DataFrame,
    names: DataFrame,
    blockbuster_rating: float = 8.0,
    blockbuster_votes: int = 1_000_000,
) -> DataFrame:
    """Mean rating of a region's titles with each blockbuster actor against the region's other titles.

    Each title weighs once per region, so ``akas`` and ``principals`` may keep
    exact repeats.  The titles without an actor are never listed: their count
    and rating sum are the region's totals less those of the actor's titles.
    """
    scored = rated(ratings).select("tconst", tenths("averageRating").alias("_t"))
    blockbusters = ratings.where(
        (F.col("averageRating") > blockbuster_rating) & (F.col("numVotes") > blockbuster_votes)
    )
    credits = principals.where(is_actor("category")).select("tconst", "nconst")
    stars = credits.join(blockbusters, "tconst", "left_semi").select("nconst").distinct()
    released = _known_region(akas).select(F.col("titleId").alias("tconst"), "region").distinct().join(scored, "tconst")
    totals = released.groupBy("region").agg(F.count(F.lit(1)).alias("_all"), F.sum("_t").alias("_all_t"))
    own = (
        credits.join(stars, "nconst", "left_semi")
        .distinct()
        .join(released, "tconst")
        .groupBy("nconst", "region")
        .agg(F.count(F.lit(1)).alias("titles"), F.sum("_t").alias("_own_t"))
    )
    mean_with = F.col("_own_t").cast("double") / F.col("titles").cast("double") / F.lit(10.0)
    others = F.col("_all") - F.col("titles")
    mean_without = F.try_divide((F.col("_all_t") - F.col("_own_t")).cast("double"), others.cast("double")) / F.lit(10.0)
    # Region codes are a short list, so their totals are broadcast.
    return (
        own.join(F.broadcast(totals), "region")
        .join(names.select("nconst", "primaryName"), "nconst")
        .select(
            "nconst",
            "primaryName",
            "region",
            "titles",
            mean_with.alias("avg_with"),
            mean_without.alias("avg_without"),
            (mean_with - mean_without).alias("rating_effect"),
        )
    )


def actor_rating_effect_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return actor_rating_effect_by_region(cat.akas_rowwise, cat.ratings, cat.principals_rowwise, cat.names)


ACTOR_RATING_EFFECT_BY_REGION_SQL = CLEANED_TABLES_SQL + """
, credits AS (SELECT DISTINCT tconst, nconst FROM principals WHERE category IN ('actor', 'actress')),
stars AS (
    SELECT DISTINCT n.nconst, n.primaryName
    FROM names n JOIN credits c ON c.nconst = n.nconst JOIN voted r ON r.tconst = c.tconst
    WHERE r.averageRating > 8.0 AND r.numVotes > 1000000
),
released AS (
    SELECT DISTINCT a.region, r.tconst, CAST(r.averageRating * 10 AS BIGINT) AS t
    FROM akas a JOIN rated r ON r.tconst = a.titleId WHERE a.region <> 'Unknown'
),
totals AS (SELECT region, count(*) AS n, sum(t) AS t FROM released GROUP BY region),
own AS (
    SELECT s.nconst, s.primaryName, x.region, count(*) AS titles, sum(x.t) AS t
    FROM stars s JOIN credits c ON c.nconst = s.nconst JOIN released x ON x.tconst = c.tconst
    GROUP BY s.nconst, s.primaryName, x.region
),
means AS (
    SELECT o.nconst, o.primaryName, o.region, o.titles, CAST(o.t AS DOUBLE) / o.titles / 10 AS avg_with,
           CASE WHEN a.n > o.titles THEN CAST(a.t - o.t AS DOUBLE) / (a.n - o.titles) / 10 END AS avg_without
    FROM own o JOIN totals a ON a.region = o.region
)
SELECT *, avg_with - avg_without AS rating_effect FROM means
"""


# --------------------------------------------------------------------------
# Language rating trends


def language_rating_trends(
    basics: DataFrame, ratings: DataFrame, akas: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Per known alias language, mean rating of recent titles against all dated titles.

    Every alias row weighs once; recent means ``startYear >= as_of_year - 5``.
    Aliases are counted per (title, language) before the join.
    """
    year = _current_year() if as_of_year is None else as_of_year
    titles = (
        basics.where(F.col("startYear").isNotNull())
        .select("tconst", "startYear")
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
    )
    aliases = (
        akas.where(F.col("language") != UNKNOWN)
        .groupBy(F.col("titleId").alias("tconst"), "language")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    recent = F.col("startYear") >= year - 5
    weighted = F.col("averageRating") * F.col("_w")
    stats = (
        aliases.join(titles, "tconst")
        .groupBy("language")
        .agg(
            F.sum(F.when(recent, weighted)).alias("_rs"),
            F.sum(F.when(recent, F.col("_w"))).alias("_rn"),
            F.sum(weighted).alias("_s"),
            F.sum("_w").alias("_n"),
        )
        .where(F.col("_rn") > 0)
    )
    # Ratings are whole tenths, so equal means are equal numbers whatever the counts.
    recent_mean = (F.col("_rs") * 10).cast("double") / (F.col("_rn") * 10).cast("double")
    all_mean = (F.col("_s") * 10).cast("double") / (F.col("_n") * 10).cast("double")
    return stats.select(
        "language",
        recent_mean.alias("Avg_Rating_Last_5_Years"),
        all_mean.alias("Avg_Rating_All_Time"),
        (recent_mean - all_mean).alias("Rating_Difference"),
    )


def language_rating_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return language_rating_trends(cat.basics, cat.ratings, cat.akas, as_of_year=AS_OF_YEAR)


LANGUAGE_RATING_TRENDS_SQL = CLEANED_TABLES_SQL + """
, r AS (
    SELECT a.language, b.startYear, x.averageRating
    FROM akas a JOIN basics b ON b.tconst = a.titleId JOIN rated x ON x.tconst = a.titleId
    WHERE a.language <> 'Unknown' AND b.startYear IS NOT NULL
),
s AS (
    SELECT language,
           CAST(sum(averageRating) FILTER (WHERE startYear >= 2025 - 5) AS DOUBLE)
               / count(averageRating) FILTER (WHERE startYear >= 2025 - 5) AS recent,
           CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / count(averageRating) / 10 AS alltime
    FROM r GROUP BY language HAVING count(*) FILTER (WHERE startYear >= 2025 - 5) > 0
)
SELECT language, recent AS Avg_Rating_Last_5_Years, alltime AS Avg_Rating_All_Time,
       recent - alltime AS Rating_Difference
FROM s
"""


# --------------------------------------------------------------------------
# Recent titles by region


def recent_titles_by_region(
    akas: DataFrame, basics: DataFrame, ratings: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Per known region, alias rows of recent titles and their mean rating.

    Every alias row counts (there is no original-title filter); unrated titles
    count in ``num_original_titles`` but not in the mean.
    """
    year = _current_year() if as_of_year is None else as_of_year
    recent = basics.where(F.col("startYear") >= year - 5).select("tconst")
    aliases = _aliases_per_title_region(akas).join(recent, "tconst", "left_semi")
    joined = aliases.join(rated(ratings).select("tconst", "averageRating"), "tconst", "left")
    return joined.groupBy("region").agg(
        F.sum("_aliases").cast("long").alias("num_original_titles"),
        F.try_divide(
            F.sum(tenths("averageRating") * F.col("_aliases")).cast("double"),
            F.sum(F.when(F.col("averageRating").isNotNull(), F.col("_aliases"))).cast("double") * 10,
        ).alias("avg_rating"),
    )


def recent_titles_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return recent_titles_by_region(cat.akas, cat.basics, cat.ratings, as_of_year=AS_OF_YEAR)


_RECENT_BY_REGION_SQL = """
, rr AS (
    SELECT a.region, count(*) AS num_original_titles,
           CAST(sum(CAST(x.averageRating * 10 AS BIGINT)) AS DOUBLE) / count(x.averageRating) / 10 AS avg_rating
    FROM akas a JOIN basics b ON b.tconst = a.titleId LEFT JOIN rated x ON x.tconst = a.titleId
    WHERE a.region <> 'Unknown' AND b.startYear >= 2025 - 5
    GROUP BY a.region
)
"""
RECENT_TITLES_BY_REGION_SQL = CLEANED_TABLES_SQL + _RECENT_BY_REGION_SQL + "SELECT * FROM rr"


def region_volume_rating_correlation(recent_by_region: DataFrame) -> DataFrame:
    """Pearson correlation of alias volume and mean rating over regions.

    Takes the output of ``recent_titles_by_region``; regions without a mean are
    left out.  NULL with fewer than two regions or a constant column.
    """
    rows = recent_by_region.where(F.col("avg_rating").isNotNull())
    x = F.col("num_original_titles").cast("double")
    y = F.col("avg_rating")
    n = F.count(F.lit(1))
    return rows.agg(
        n.cast("long").alias("regions"),
        F.when((n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y)).alias("correlation"),
    )


def region_volume_rating_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_volume_rating_correlation(recent_titles_by_region_job(spark, folder))


REGION_VOLUME_RATING_CORRELATION_SQL = CLEANED_TABLES_SQL + _RECENT_BY_REGION_SQL + """
SELECT count(*) AS regions,
       CASE WHEN count(*) >= 2 AND var_pop(CAST(num_original_titles AS DOUBLE)) > 0 AND var_pop(avg_rating) > 0
            THEN corr(CAST(num_original_titles AS DOUBLE), avg_rating) END AS correlation
FROM rr WHERE avg_rating IS NOT NULL
"""


# --------------------------------------------------------------------------
# Ranked aliases and rating quartiles per region


def ranked_aliases_by_region(
    akas: DataFrame, ratings: DataFrame, basics: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Every alias of a recent rated title, ranked by rating within its region.

    Ties share a rank and leave gaps.  The rank is 1 plus the number of rows in
    the region with a strictly higher rating, computed from counts per
    (region, rating) so a large region never sits in one task.
    """
    year = _current_year() if as_of_year is None else as_of_year
    recent = basics.where(F.col("startYear") >= year - 5).select(F.col("tconst").alias("titleId"))
    rows = (
        _known_region(akas)
        .join(recent, "titleId", "left_semi")
        .join(rated(ratings).select(F.col("tconst").alias("titleId"), "averageRating"), "titleId")
        .select("title", "region", "averageRating")
    )
    # Some hundred region codes times 91 possible ratings.
    return rank_by_counts(rows, ["region"], "averageRating", "rank_by_rating", few_values=True).select(
        "title", "region", "averageRating", "rank_by_rating"
    )


def ranked_aliases_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return ranked_aliases_by_region(cat.akas, cat.ratings, cat.basics, as_of_year=AS_OF_YEAR)


RANKED_ALIASES_BY_REGION_SQL = CLEANED_TABLES_SQL + """
SELECT a.title, a.region, x.averageRating,
       CAST(rank() OVER (PARTITION BY a.region ORDER BY x.averageRating DESC) AS INTEGER) AS rank_by_rating
FROM akas a JOIN basics b ON b.tconst = a.titleId JOIN rated x ON x.tconst = a.titleId
WHERE a.region <> 'Unknown' AND b.startYear >= 2025 - 5
"""


def rating_quartiles_by_region(akas: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each alias row of a rated title in a rating quartile within its known region.

    Rows are ordered by rating (best first), then title id and alias order,
    and cut into four buckets whose sizes differ by at most one.  Only ids are
    sorted; title texts are joined to the result.
    """
    titles = basics.select(F.col("tconst").alias("titleId"), "primaryTitle")
    rows = (
        _known_region(akas)
        .select("titleId", "ordering", "region")
        .join(rated(ratings).select(F.col("tconst").alias("titleId"), "averageRating"), "titleId")
        .join(titles, "titleId", "left_semi")
    )
    quartiles = ntile_in_groups(
        rows, ["region"], [F.col("averageRating").desc(), F.col("titleId").asc(), F.col("ordering").asc()], 4,
        "rating_quartile", few_groups=True,
    )
    return quartiles.join(titles, "titleId").select("primaryTitle", "region", "averageRating", "rating_quartile")


def rating_quartiles_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return rating_quartiles_by_region(cat.akas, cat.basics, cat.ratings)


RATING_QUARTILES_BY_REGION_SQL = CLEANED_TABLES_SQL + """
SELECT b.primaryTitle, a.region, x.averageRating,
       CAST(ntile(4) OVER (PARTITION BY a.region ORDER BY x.averageRating DESC, a.titleId, a.ordering) AS INTEGER)
           AS rating_quartile
FROM akas a JOIN basics b ON b.tconst = a.titleId JOIN rated x ON x.tconst = a.titleId
WHERE a.region <> 'Unknown'
"""


# --------------------------------------------------------------------------
# Translations per original title text and region


def translations_by_region(akas: DataFrame, basics: DataFrame, by_id: bool = False) -> DataFrame:
    """Alias rows per original-title text and known region; equal texts merge.

    With ``by_id=True`` titles sharing a text stay apart, keyed by ``tconst``.
    """
    aliases = _aliases_per_title_region(akas)
    joined = aliases.join(basics.select("tconst", "originalTitle"), "tconst")
    if by_id:
        return joined.select("tconst", "originalTitle", "region", F.col("_aliases").cast("long").alias("num_translations"))
    return joined.groupBy("originalTitle", "region").agg(F.sum("_aliases").cast("long").alias("num_translations"))


def translations_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return translations_by_region(cat.akas, cat.basics)


TRANSLATIONS_BY_REGION_SQL = CLEANED_TABLES_SQL + """
SELECT b.originalTitle, a.region, count(*) AS num_translations
FROM akas a JOIN basics b ON b.tconst = a.titleId
WHERE a.region <> 'Unknown'
GROUP BY b.originalTitle, a.region
"""


# --------------------------------------------------------------------------
# Regions with the best-rated movies


def map_labels(df: DataFrame, column: str, lookup: DataFrame, default: str = UNKNOWN, name: str = "label") -> DataFrame:
    """Label codes from a (code, label) lookup; unmatched codes get ``default``.

    The lookup is a bounded code list (such as ISO regions) and is broadcast.
    """
    pairs = lookup.toDF("_code", "_label")
    return df.join(F.broadcast(pairs), df[column] == pairs["_code"], "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col("_label"), F.lit(default)).alias(name)
    )


def top_regions_by_rating(
    basics: DataFrame,
    akas: DataFrame,
    ratings: DataFrame,
    countries: DataFrame,
    min_votes: int = 1000,
    top_n: int = 10,
) -> DataFrame:
    """The ``top_n`` regions by mean rating over aliases of well-voted movies.

    Every region counts, 'Unknown' included; names come from the country list.
    """
    movies = (
        basics.where(F.col("titleType") == "movie")
        .select("tconst")
        .join(rated(ratings).where(F.col("numVotes") >= min_votes).select("tconst", "averageRating"), "tconst")
    )
    aliases = (
        akas.join(movies.select(F.col("tconst").alias("titleId")), "titleId", "left_semi")
        .groupBy(F.col("titleId").alias("tconst"), "region")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    means = (
        aliases.join(movies, "tconst")
        .groupBy("region")
        .agg((F.sum(tenths("averageRating") * F.col("_w")).cast("double") / F.sum("_w").cast("double") / 10).alias("avg_rating"))
    )
    best = top_k(means, top_n, [F.col("avg_rating").desc(), F.col("region").asc()])
    return map_labels(best, "region", countries.select("region_code", "country_name"), UNKNOWN, "country")


def top_regions_by_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return top_regions_by_rating(cat.basics, cat.akas, cat.ratings, cat.countries)


TOP_REGIONS_BY_RATING_SQL = CLEANED_TABLES_SQL + """
, m AS (
    SELECT a.region, CAST(sum(CAST(x.averageRating * 10 AS BIGINT)) AS DOUBLE) / count(x.averageRating) / 10 AS avg_rating
    FROM akas a JOIN basics b ON b.tconst = a.titleId JOIN rated x ON x.tconst = a.titleId
    WHERE b.titleType = 'movie' AND x.numVotes >= 1000
    GROUP BY a.region ORDER BY avg_rating DESC, a.region ASC LIMIT 10
)
SELECT m.region, m.avg_rating, COALESCE(c.country_name, 'Unknown') AS country
FROM m LEFT JOIN country_codes c ON c.region_code = m.region
"""


# --------------------------------------------------------------------------
# Best directors per decade for chosen genres and regions


def top_directors_by_decade(
    basics: DataFrame,
    ratings: DataFrame,
    crew: DataFrame,
    akas: DataFrame,
    genres: Sequence[str] = ("Drama",),
    regions: Sequence[str] = ("US",),
    top_n: int = 3,
    min_movies: int = 3,
) -> DataFrame:
    """Per decade, the best directors of rated movies of chosen genres released in chosen regions."""
    in_regions = akas.where(F.col("region").isin(*regions)).select(F.col("titleId").alias("tconst"))
    movies = (
        basics.where(
            (F.col("titleType") == "movie")
            & F.col("startYear").isNotNull()
            & F.arrays_overlap("genres", F.array(*[F.lit(g) for g in genres]))
        )
        .select("tconst", bucket("startYear", 10).alias("decade"))
        .join(in_regions, "tconst", "left_semi")
        .join(rated(ratings).select("tconst", "averageRating"), "tconst")
    )
    stats = (
        movies.join(crew.select("tconst", F.explode(F.array_distinct("directors")).alias("director")), "tconst")
        .groupBy("decade", "director")
        .agg(mean_rating("averageRating").alias("avg_rating"), F.count(F.lit(1)).alias("movie_count"))
        .where(F.col("movie_count") >= min_movies)
    )
    return top_k_per_group(
        stats, ["decade"], [F.col("avg_rating").desc(), F.col("movie_count").desc(), F.col("director").asc()], top_n
    ).select("decade", "director", "avg_rating", "movie_count")


def top_directors_by_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return top_directors_by_decade(cat.basics, cat.ratings, cat.crew, cat.akas_rowwise)


TOP_DIRECTORS_BY_DECADE_SQL = CLEANED_TABLES_SQL + """
, m AS (
    SELECT b.tconst, CAST((b.startYear // 10) * 10 AS INTEGER) AS decade, x.averageRating
    FROM basics b JOIN rated x ON x.tconst = b.tconst
    WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL AND list_has_any(b.genres, ['Drama'])
      AND b.tconst IN (SELECT titleId FROM akas WHERE region IN ('US'))
),
d AS (SELECT DISTINCT tconst, unnest(directors) AS director FROM crew),
s AS (
    SELECT m.decade, d.director, CAST(sum(CAST(m.averageRating * 10 AS BIGINT)) AS DOUBLE) / count(*) / 10 AS avg_rating, count(*) AS movie_count
    FROM m JOIN d ON d.tconst = m.tconst GROUP BY m.decade, d.director HAVING count(*) >= 3
)
SELECT decade, director, avg_rating, movie_count FROM (
    SELECT *, row_number() OVER (PARTITION BY decade ORDER BY avg_rating DESC, movie_count DESC, director) AS rn FROM s
) WHERE rn <= 3
"""
