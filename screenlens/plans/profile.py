"""Data-quality profiles of catalog tables.

Every profile is a Spark aggregate that returns a DataFrame; nothing is pulled
into pandas.  Per-column measures of one table are computed in a single
aggregate over one scan and turned into rows with ``inline``; profiles of
several tables are unions of per-table results.  Raw tables are profiled as
stored (repeats included); the runtime, list and crew profiles work on
cleaned tables.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from screenlens.functions.columns import percent_half_up
from screenlens.operators.binning import equal_width_histogram, gaussian_density, labelled_bins as _labelled_bins
from screenlens.operators.ranking import top_k
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import (
    CLEANED_TABLES_SQL,
    UNKNOWN,
    filter_by_group_limit,
    normalize_missing as _normalize_missing,
    runtime_limit,
)
from screenlens.session import output_folder
from screenlens.sources.schemas import MISSING, RAW_KEYS, RAW_TABLES

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
FLOATING = (FloatType, DoubleType)

# Vote-count bin edges per zoom level, for the labelled vote histogram.
VOTE_ZOOMS: dict[str, tuple[float, ...]] = {
    "all": (0, 50000, 100000, 150000, 200000, 250000, math.inf),
    "le_50000": (0, 5000, 10000, 15000, 20000, 30000, 40000, 50000),
    "le_5000": (0, 500, 1000, 1500, 2000, 3000, 4000, 5000),
    "le_500": (0, 50, 100, 150, 200, 300, 400, 500),
}

# Related column pairs whose missing values are compared.
NULL_PATTERN_PAIRS: tuple[tuple[str, str, str], ...] = (
    ("title_crew", "directors", "writers"),
    ("title_akas", "region", "language"),
    ("name_basics", "primaryProfession", "knownForTitles"),
)

# Numeric measures summarised, and the factor that makes each an exact integer.
SUMMARY_COLUMNS: tuple[tuple[str, str, int], ...] = (
    ("title_ratings", "averageRating", 10),
    ("title_ratings", "numVotes", 1),
    ("title_akas", "ordering", 1),
    ("title_principals", "ordering", 1),
    ("title_episode", "seasonNumber", 1),
    ("title_episode", "episodeNumber", 1),
)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, list(frames))


def _is_text(dtype) -> bool:
    return isinstance(dtype, StringType)


def _per_column(df: DataFrame, measures: Mapping[str, Column], fields: Sequence[str], *leading: tuple[str, Column]) -> DataFrame:
    """One aggregate over ``df``; ``measures`` maps a name to a function of a column.

    Returns one row per column in ``fields`` with ``leading`` literal columns,
    ``column`` and one column per measure.
    """
    aggs = []
    for i, c in enumerate(fields):
        for m, make in measures.items():
            aggs.append(make(c).alias(f"_{i}_{m}"))
    agg = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                *[lit.alias(name) for name, lit in leading],
                F.lit(c).alias("column"),
                *[F.col(f"_{i}_{m}").alias(m) for m in measures],
            )
            for i, c in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows))


# --------------------------------------------------------------------------
# Shape, missing values, NaN and distinct counts of raw tables


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, and the text and numeric columns of each table."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        text = ",".join(f.name for f in fields if _is_text(f.dataType))
        numeric = ",".join(f.name for f in fields if isinstance(f.dataType, INTEGRAL + FLOATING))
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table"),
                "row_count",
                F.lit(len(fields)).cast("int").alias("column_count"),
                F.lit(text).alias("text_columns"),
                F.lit(numeric).alias("numeric_columns"),
            )
        )
    return _union(frames)


def _missing(df: DataFrame, tokens: Sequence[str]):
    types = {f.name: f.dataType for f in df.schema.fields}

    def make(c: str) -> Column:
        x = F.col(c)
        cond = x.isNull()
        if isinstance(types[c], FLOATING):
            cond = cond | F.isnan(x)
        if _is_text(types[c]) and tokens:
            cond = cond | x.isin(*tokens)
        return F.count_if(cond).cast("long")

    return make


def missing_counts(tables: Mapping[str, DataFrame], tokens: Sequence[str] = (MISSING, "NaN")) -> DataFrame:
    """Missing cells per column: NULL, NaN, or text exactly equal to a token."""
    return _union(
        _per_column(df, {"missing": _missing(df, tokens)}, df.columns, ("table", F.lit(name)))
        for name, df in tables.items()
    )


def nan_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NaN cells per column: NaN floats, or text exactly 'NaN'; 0 for integers."""
    frames = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}

        def make(c: str, types=types) -> Column:
            if isinstance(types[c], FLOATING):
                return F.count_if(F.isnan(c)).cast("long")
            if _is_text(types[c]):
                return F.count_if(F.col(c) == F.lit("NaN")).cast("long")
            return F.lit(0).cast("long")

        frames.append(_per_column(df, {"nan_count": make}, df.columns, ("table", F.lit(name))))
    return _union(frames)


def _value_groups(df: DataFrame) -> DataFrame:
    """Rows per (column index ``i``, value as text ``v``) of every column of ``df``.

    Each row becomes narrow (column, value) pairs that are counted per pair,
    combined map-side first.  This shuffles one value per cell instead of
    copying whole rows once per column, as separate ``count_distinct``
    aggregates would.  Floating values are normalised so 0.0 and -0.0 are one
    value.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for i, c in enumerate(df.columns):
        v = F.col(c) + F.lit(0.0) if isinstance(types[c], FLOATING) else F.col(c)
        entries.append(F.struct(F.lit(i).alias("i"), v.cast("string").alias("v")))
    pairs = df.select(F.explode(F.array(*entries)).alias("_p")).select("_p.i", "_p.v")
    return pairs.groupBy("i", "v").agg(F.count(F.lit(1)).alias("_n"))


def _column_names(df: DataFrame) -> DataFrame:
    # One row per column of the table.
    return df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(df.columns)], "i int, column string")


def distinct_values_per_column(df: DataFrame, count_null: bool = False) -> DataFrame:
    """Exact distinct values of every column of ``df``: ``i``, ``column``, ``distinct_values``.

    NULL counts as a value only with ``count_null``.
    """
    counted = _value_groups(df).groupBy("i").agg(
        (F.count("v") + (F.count_if(F.col("v").isNull()) if count_null else F.lit(0))).cast("long").alias("distinct_values")
    )
    # One row per column of the table on each side.
    return _column_names(df).join(F.broadcast(counted), "i", "left").select(
        "i", "column", F.coalesce(F.col("distinct_values"), F.lit(0).cast("long")).alias("distinct_values")
    )


def distinct_counts(tables: Mapping[str, DataFrame], count_null: bool = False) -> DataFrame:
    """Exact distinct values per column; with ``count_null`` NULL adds one if present."""
    return _union(
        distinct_values_per_column(df, count_null).select(F.lit(name).alias("table"), "column", "distinct_values")
        for name, df in tables.items()
    )


def approx_distinct_counts(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct non-NULL values per column."""

    def make(c: str) -> Column:
        return F.approx_count_distinct(c, rsd).cast("double")

    return _union(
        _per_column(df, {"approx_distinct": make}, df.columns, ("table", F.lit(name))) for name, df in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: NULLs, distinct values, rows, NULL share, type and smallest value.

    Each table is read once, into counts per (column, value); all measures come
    from these.  Text is compared by code point, numbers as numbers.
    """
    frames = []
    for name, df in tables.items():
        text = [i for i, f in enumerate(df.schema.fields) if _is_text(f.dataType)]
        smallest = F.when(F.col("i").isin(*text), F.col("_text")).otherwise(F.col("_number"))
        measured = _value_groups(df).groupBy("i").agg(
            F.sum(F.when(F.col("v").isNull(), F.col("_n"))).alias("_nulls"),
            F.count("v").alias("_values"),
            F.sum("_n").alias("_rows"),
            F.min("v").alias("_text"),
            F.min_by("v", F.expr("try_cast(v AS double)")).alias("_number"),
        )
        types = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
        columns = df.sparkSession.createDataFrame(types, "i int, column string, data_type string")
        nulls, rows = (F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ("_nulls", "_rows"))
        # Both sides have one row per column.
        frames.append(
            columns.join(F.broadcast(measured), "i", "left").select(
                F.lit(name).alias("table"),
                "column",
                nulls.alias("nulls"),
                F.coalesce(F.col("_values"), F.lit(0).cast("long")).alias("distinct_values"),
                rows.alias("total_rows"),
                F.try_divide(nulls * F.lit(100.0), rows.cast("double")).alias("null_pct"),
                "data_type",
                F.coalesce(smallest, F.lit("N/A")).alias("example"),
            )
        )
    return _union(frames)


def completeness_report(df: DataFrame) -> DataFrame:
    """Per column: missing (NULL or the marker), present, missing share and empty texts."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if _is_text(types[c]):
            cond = cond | (F.col(c) == F.lit(MISSING))
        return F.count_if(cond).cast("long")

    measures = {
        "null_count": missing,
        "rows": lambda c: F.count(F.lit(1)).cast("long"),
        "empty_count": lambda c: (F.count_if(F.col(c) == F.lit("")) if _is_text(types[c]) else F.lit(0)).cast("long"),
    }
    prof = _per_column(df, measures, df.columns)
    return prof.select(
        "column",
        "null_count",
        (F.col("rows") - F.col("null_count")).alias("non_null_count"),
        percent_half_up(F.col("null_count"), F.col("rows")).alias("null_pct"),
        "empty_count",
    )


def null_rate_by_group(
    df: DataFrame, group: str = "titleType", columns: Sequence[str] = ("startYear", "endYear", "runtimeMinutes")
) -> DataFrame:
    """Per group and column: missing cells (NULL or the marker), rows and share."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull() | (F.col(c) == F.lit(MISSING))).alias(f"_m{i}"))
    counts = df.groupBy(group).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(columns)])
    return counts.select(group, "_total", F.inline(rows)).select(
        group,
        "column",
        F.col("missing").cast("long").alias("missing"),
        F.col("_total").cast("long").alias("total"),
        percent_half_up(F.col("missing"), F.col("_total")).alias("missing_pct"),
    )


def null_patterns(tables: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str, str]] = NULL_PATTERN_PAIRS) -> DataFrame:
    """For column pairs: rows where only a, only b, both or neither is missing."""
    frames = []
    for table, a, b in pairs:
        df = tables[table]
        ma = F.col(a).isNull() | (F.col(a) == F.lit(MISSING))
        mb = F.col(b).isNull() | (F.col(b) == F.lit(MISSING))
        agg = df.agg(
            F.count_if(ma & ~mb).alias("only_a"),
            F.count_if(~ma & mb).alias("only_b"),
            F.count_if(ma & mb).alias("both"),
            F.count_if(~ma & ~mb).alias("neither"),
            F.count(F.lit(1)).alias("_rows"),
        )
        frames.append(
            agg.select(
                F.lit(table).alias("table"),
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.col("only_a").cast("long").alias("only_a"),
                F.col("only_b").cast("long").alias("only_b"),
                F.col("both").cast("long").alias("both"),
                F.col("neither").cast("long").alias("neither"),
                F.try_divide(
                    (F.col("only_a") + F.col("only_b") + F.col("both")).cast("double") * F.lit(100.0),
                    F.col("_rows").cast("double"),
                ).alias("either_pct"),
            )
        )
    return _union(frames)


def rows_with_missing(df: DataFrame, missing: Sequence[str], present: Sequence[str] = ()) -> DataFrame:
    """Rows where every ``missing`` column is missing and every ``present`` one is not."""
    cond = F.lit(True)
    for c in missing:
        cond = cond & (F.col(c).isNull() | (F.col(c) == F.lit(MISSING)))
    for c in present:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(MISSING))
    return df.where(cond)


def summary_stats(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str, int]] = SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of numeric measures.

    Each measure times its factor is an exact integer, so sums are exact and the
    results do not depend on how partial aggregates are combined.
    """
    frames = []
    for table, column, scale in columns:
        x = (F.col(column).cast("decimal(20,6)") * F.lit(scale)).cast("decimal(38,0)")
        n = F.count(x)
        s1 = F.sum(x)
        s2 = F.sum(x * x)
        agg = tables[table].agg(
            n.alias("_n"),
            s1.alias("_s1"),
            s2.alias("_s2"),
            F.min(F.col(column)).cast("double").alias("min"),
            F.max(F.col(column)).cast("double").alias("max"),
        )
        frames.append(
            agg.select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.col("_n").cast("long").alias("count"),
                F.try_divide(F.col("_s1").cast("double") / F.lit(float(scale)), F.col("_n").cast("double")).alias("mean"),
                F.when(
                    F.col("_n") > 1,
                    F.sqrt(
                        (F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
                        / (F.col("_n") * (F.col("_n") - F.lit(1))).cast("double")
                    )
                    / F.lit(float(scale)),
                ).alias("stddev"),
                "min",
                "max",
            )
        )
    return _union(frames)


def value_ranges(df: DataFrame, columns: Sequence[str] = ("startYear", "endYear")) -> DataFrame:
    """Minimum and maximum of each column over non-NULL values."""
    return _per_column(
        df,
        {"min_value": lambda c: F.min(c), "max_value": lambda c: F.max(c)},
        list(columns),
    )


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows and exactly repeated rows (every column equal, NULL equal to NULL)."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            groups.agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")).select(
                F.lit(name).alias("table"),
                F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"),
                (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicate_rows"),
            )
        )
    return _union(frames)


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("tconst",)) -> DataFrame:
    """Key values occurring in more than one row, with their number of rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def value_counts(
    df: DataFrame, columns: str | Sequence[str], top_n: int | None = None, count_name: str = "count"
) -> DataFrame:
    """Rows per distinct value of one or more columns (NULL is a value).

    With ``top_n`` only the most frequent are kept, ties broken by the values.
    Counting is combined map-side, so a value held by most rows costs no more
    than any other.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    if top_n is None:
        return counts
    return top_k(counts, top_n, [F.col(count_name).desc(), *[F.col(c).asc() for c in cols]])


def distinct_values(df: DataFrame, column: str, descending: bool = True, limit: int = 20) -> DataFrame:
    """A column's distinct non-NULL values, the ``limit`` largest (or smallest)."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    order = F.col(column).desc() if descending else F.col(column).asc()
    return top_k(values, limit, [order])


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows holding the largest non-NULL value of ``column``."""
    top = df.agg(F.max(column).alias("_max"))
    # One row: the maximum.
    return df.join(F.broadcast(top), F.col(column) == F.col("_max"), "left_semi")


def country_coverage(akas: DataFrame, excluded: Sequence[str] = ("XWW", "XWG", UNKNOWN), top_n: int = 20) -> DataFrame:
    """Countries ranked by alias rows and by distinct titles; the top ``top_n`` of either."""
    stats = (
        akas.where(~F.col("country").isin(*excluded))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("alias_rows"), F.count_distinct("titleId").alias("distinct_titles"))
    )
    # One row per country: a bounded list, so a global window is cheap.
    by_rows = Window.orderBy(F.col("alias_rows").desc(), F.col("country").asc())
    by_titles = Window.orderBy(F.col("distinct_titles").desc(), F.col("country").asc())
    ranked = stats.select(
        "country",
        "alias_rows",
        "distinct_titles",
        F.row_number().over(by_rows).alias("_r"),
        F.row_number().over(by_titles).alias("_t"),
    )
    return ranked.where((F.col("_r") <= top_n) | (F.col("_t") <= top_n)).select(
        "country",
        F.col("alias_rows").cast("long").alias("alias_rows"),
        F.col("distinct_titles").cast("long").alias("distinct_titles"),
        F.when(F.col("_r") <= top_n, F.col("_r")).cast("int").alias("rows_rank"),
        F.when(F.col("_t") <= top_n, F.col("_t")).cast("int").alias("titles_rank"),
    )


def list_lengths(names: DataFrame, column: str = "primaryProfession", length: int | None = 1) -> DataFrame:
    """People with their number of professions, optionally only those with ``length``."""
    out = names.select("nconst", "primaryName", F.array_size(column).cast("int").alias("profession_count"))
    return out if length is None else out.where(F.col("profession_count") == length)


def distinct_members(crew: DataFrame, columns: Sequence[str] = ("directors", "writers")) -> DataFrame:
    """Distinct ids per list column and that number as a share of the rows."""
    rows = crew.agg(F.count(F.lit(1)).alias("_rows"))
    frames = []
    for c in columns:
        ids = crew.select(F.explode(c).alias("_id")).agg(F.count_distinct("_id").alias("distinct_members"))
        # Both sides are single-row aggregates.
        frames.append(
            ids.crossJoin(rows).select(
                F.lit(c).alias("column"),
                F.col("distinct_members").cast("long").alias("distinct_members"),
                F.try_divide(F.col("distinct_members") * F.lit(100.0), F.col("_rows").cast("double")).alias("pct_of_rows"),
            )
        )
    return _union(frames)


def equal_sets_share(crew: DataFrame, a: str = "directors", b: str = "writers") -> DataFrame:
    """Rows whose two lists hold the same set of ids; a NULL list never matches."""
    same = (
        F.col(a).isNotNull()
        & F.col(b).isNotNull()
        & (F.array_size(F.array_except(a, b)) == 0)
        & (F.array_size(F.array_except(b, a)) == 0)
    )
    agg = crew.agg(F.count_if(same).alias("equal_rows"), F.count(F.lit(1)).alias("total_rows"))
    return agg.select(
        F.col("equal_rows").cast("long").alias("equal_rows"),
        F.col("total_rows").cast("long").alias("total_rows"),
        F.try_divide(F.col("equal_rows") * F.lit(100.0), F.col("total_rows").cast("double")).alias("pct"),
    )


def top_members(crew: DataFrame, columns: Sequence[str] = ("directors", "writers"), top_n: int = 50) -> DataFrame:
    """The most-mentioned members of each list column, ranked."""
    frames = []
    for c in columns:
        counts = crew.select(F.explode(c).alias("member")).groupBy("member").agg(F.count(F.lit(1)).alias("mentions"))
        order = [F.col("mentions").desc(), F.col("member").asc()]
        best = top_k(counts, top_n, order)
        # At most top_n rows reach this window.
        frames.append(
            best.select(
                F.lit(c).alias("column"),
                "member",
                F.col("mentions").cast("long").alias("mentions"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            )
        )
    return _union(frames)


def dual_role_people(crew: DataFrame, top_n: int = 50) -> DataFrame:
    """People who both write and direct, by total mentions."""
    writers = crew.select(F.explode("writers").alias("person")).groupBy("person").agg(F.count(F.lit(1)).alias("writer_mentions"))
    directors = crew.select(F.explode("directors").alias("person")).groupBy("person").agg(
        F.count(F.lit(1)).alias("director_mentions")
    )
    both = writers.join(directors, "person").select(
        "person",
        F.col("writer_mentions").cast("long").alias("writer_mentions"),
        F.col("director_mentions").cast("long").alias("director_mentions"),
        (F.col("writer_mentions") + F.col("director_mentions")).cast("long").alias("count"),
    )
    return top_k(both, top_n, [F.col("count").desc(), F.col("person").asc()])


def sequence_gaps(df: DataFrame, columns: Sequence[str] = ("seasonNumber", "episodeNumber"), max_step: int = 2) -> DataFrame:
    """Distinct values more than ``max_step`` away from a neighbouring distinct value.

    The window runs over the distinct values of each column, whose number is
    bounded by the numbering range rather than by the table size.
    """
    frames = []
    for c in columns:
        vals = df.select(F.lit(c).alias("column"), F.col(c).cast("int").alias("value")).where(F.col("value").isNotNull()).distinct()
        w = Window.partitionBy("column").orderBy("value")
        prev = F.lag("value").over(w)
        nxt = F.lead("value").over(w)
        far = (prev.isNotNull() & (F.col("value") - prev > max_step)) | (nxt.isNotNull() & (nxt - F.col("value") > max_step))
        frames.append(vals.withColumn("_far", far).where(F.col("_far")).drop("_far"))
    return _union(frames)


def limit_violation_rates(basics: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Per title type with a runtime limit: titles above it, all titles and the share."""
    limit = runtime_limit("titleType", limits)
    counts = (
        basics.where(limit.isNotNull())
        .groupBy("titleType")
        .agg(F.count_if(F.col("runtimeMinutes") > limit).alias("violations"), F.count(F.lit(1)).alias("total"))
        .where(F.col("violations") > 0)
    )
    return counts.select(
        "titleType",
        F.col("violations").cast("long").alias("violations"),
        F.col("total").cast("long").alias("total"),
        percent_half_up(F.col("violations"), F.col("total")).alias("pct"),
    )


def central_tendency(basics: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Count, mean, median and mode of runtime per type, within the type's limit.

    The median is exact (the mean of the two middle values for an even count)
    and the mode takes the smallest value on a tie.
    """
    rows = filter_by_group_limit(basics, "titleType", "runtimeMinutes", limits)
    r = F.col("runtimeMinutes")
    return rows.groupBy("titleType").agg(
        F.count(r).cast("long").alias("count"),
        F.try_divide(F.sum(r).cast("double"), F.count(r).cast("double")).alias("mean"),
        F.median(r).cast("double").alias("median"),
        F.mode(r, deterministic=True).cast("int").alias("mode"),
    )


def histogram(ratings: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ratings."""
    return equal_width_histogram(ratings, "averageRating", bins, scale=10)


def runtime_histogram_by_type(basics: DataFrame, bins: int = 20, limits: dict[str, int] | None = None) -> DataFrame:
    """Equal-width runtime histogram per title type, within each type's limit."""
    rows = filter_by_group_limit(basics, "titleType", "runtimeMinutes", limits)
    return equal_width_histogram(rows, "runtimeMinutes", bins, scale=1, by=["titleType"])


def labelled_vote_bins(ratings: DataFrame, zooms: Mapping[str, Sequence[float]] = VOTE_ZOOMS) -> DataFrame:
    """Vote counts in right-closed bins at several zoom levels, empty bins kept."""
    return _labelled_bins(ratings, "numVotes", dict(zooms))


def density_curve(ratings: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ratings on evenly spaced points."""
    return gaussian_density(ratings, "averageRating", points)


def catalog_quality_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = RAW_KEYS) -> DataFrame:
    """Size, missing cells, repeated rows and repeated keys of each table.

    One chain per table, reading it once: rows are grouped on all columns
    (repeats collapse map-side), those groups are grouped on the key, and the
    totals come from the per-key groups.  Two 64-bit hashes stand for the texts
    beside the key, so that long texts are not shuffled.
    """
    frames = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        missing = sum(
            (
                (F.col(c).isNull() | (F.col(c) == F.lit(MISSING)) if _is_text(types[c]) else F.col(c).isNull()).cast("long")
                for c in df.columns
            ),
            F.lit(0).cast("long"),
        )
        texts = [c for c in df.columns if _is_text(types[c]) and c not in keys[name]]
        kept = [c for c in df.columns if c not in texts]
        # Hashes skip NULLs, so these go in as well.
        values = [*[F.col(c).isNull() for c in texts], *texts]
        hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2) if texts]
        rows = df.select(*kept, *hashes, missing.alias("_miss"))
        groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = groups.groupBy(*keys[name]).agg(
            F.sum("_n").alias("_k"), F.count(F.lit(1)).alias("_d"), F.sum(F.col("_n") * F.col("_miss")).alias("_m")
        )
        totals = per_key.agg(
            F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("_distinct"),
            F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("missing_cells"),
            F.count_if(F.col("_k") > 1).cast("long").alias("duplicate_keys"),
        )
        frames.append(
            totals.select(
                F.lit(name).alias("table"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                "missing_cells",
                (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"),
                "duplicate_keys",
            )
        )
    return _union(frames)


# --------------------------------------------------------------------------
# Jobs over a catalog folder


class _RawTables(Mapping):
    """The raw tables of a catalog folder, each read on first use."""

    def __init__(self, catalog: Catalog):
        self._catalog = catalog

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        return self._catalog.raw(name)

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def _raw(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    return _RawTables(Catalog.from_parquet(spark, folder))


def table_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_shape(_raw(spark, folder))


def missing_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_counts(_raw(spark, folder))


def nan_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return nan_counts(_raw(spark, folder))


def distinct_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_counts(_raw(spark, folder))


def approx_distinct_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return approx_distinct_counts({"title_principals": raw["title_principals"], "title_akas": raw["title_akas"]})


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(_raw(spark, folder))


def completeness_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return completeness_report(_raw(spark, folder)["title_akas"])


def null_rate_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_rate_by_group(_raw(spark, folder)["title_basics"])


def null_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_patterns(_raw(spark, folder))


def rows_with_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    return rows_with_missing(_raw(spark, folder)["name_basics"], ["primaryProfession"], ["knownForTitles"])


def summary_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary_stats(_raw(spark, folder))


def value_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_ranges(Catalog.from_parquet(spark, folder).basics)


def duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows(_raw(spark, folder))


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(_raw(spark, folder)["title_episode"], ["tconst"])


def value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(_raw(spark, folder)["title_principals"], "category")


def busiest_people_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(_raw(spark, folder)["title_principals"], "nconst", top_n=15, count_name="credits")


def distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(_raw(spark, folder)["title_episode"], "seasonNumber", True, 20)


def rows_at_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return rows_at_max(_raw(spark, folder)["title_basics"], "isAdult")


def country_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_coverage(Catalog.from_parquet(spark, folder).cleaned("title_akas"))


def list_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    return list_lengths(Catalog.from_parquet(spark, folder).names)


def distinct_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_members(Catalog.from_parquet(spark, folder).crew)


def equal_sets_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return equal_sets_share(Catalog.from_parquet(spark, folder).crew)


def top_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_members(Catalog.from_parquet(spark, folder).crew)


def dual_role_people_job(spark: SparkSession, folder: str) -> DataFrame:
    return dual_role_people(Catalog.from_parquet(spark, folder).crew)


def sequence_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequence_gaps(_raw(spark, folder)["title_episode"])


def limit_violation_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return limit_violation_rates(Catalog.from_parquet(spark, folder).basics)


def central_tendency_job(spark: SparkSession, folder: str) -> DataFrame:
    return central_tendency(Catalog.from_parquet(spark, folder).basics)


def histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(Catalog.from_parquet(spark, folder).ratings)


def runtime_histogram_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_histogram_by_type(Catalog.from_parquet(spark, folder).basics)


def labelled_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_vote_bins(Catalog.from_parquet(spark, folder).ratings)


def density_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return density_curve(Catalog.from_parquet(spark, folder).ratings)


def catalog_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw tables of a folder and keep the report as a table that a rerun replaces."""
    report = catalog_quality_report(_raw(spark, folder))
    path = output_folder(spark, "quality-report", folder)
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def normalize_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize_missing(_raw(spark, folder)["title_akas"])


# --------------------------------------------------------------------------
# DuckDB statements of the same profiles, generated from the raw schemas


def _raw_fields(table: str):
    from screenlens.sources.schemas import RAW_SCHEMAS

    return RAW_SCHEMAS[table].fields


def _q(name: str) -> str:
    return '"' + name + '"'


def _union_sql(parts: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _table_shape_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        fields = _raw_fields(t)
        text = ",".join(f.name for f in fields if _is_text(f.dataType))
        num = ",".join(f.name for f in fields if isinstance(f.dataType, INTEGRAL + FLOATING))
        parts.append(
            f"SELECT '{t}' AS \"table\", count(*) AS row_count, CAST({len(fields)} AS INTEGER) AS column_count, "
            f"'{text}' AS text_columns, '{num}' AS numeric_columns FROM {t}"
        )
    return _union_sql(parts)


def _missing_cond(f, tokens=(MISSING, "NaN")) -> str:
    c = _q(f.name)
    cond = f"{c} IS NULL"
    if isinstance(f.dataType, FLOATING):
        cond += f" OR isnan({c})"
    if _is_text(f.dataType):
        cond += " OR " + c + " IN (" + ", ".join("'" + tok.replace("'", "''") + "'" for tok in tokens) + ")"
    return cond


def _missing_counts_sql() -> str:
    return _union_sql(
        f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", count(*) FILTER (WHERE {_missing_cond(f)}) AS missing FROM {t}"
        for t in RAW_TABLES
        for f in _raw_fields(t)
    )


def _nan_counts_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        for f in _raw_fields(t):
            c = _q(f.name)
            if isinstance(f.dataType, FLOATING):
                expr = f"count(*) FILTER (WHERE isnan({c}))"
            elif _is_text(f.dataType):
                expr = f"count(*) FILTER (WHERE {c} = 'NaN')"
            else:
                expr = "count(*) FILTER (WHERE FALSE)"
            parts.append(f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", {expr} AS nan_count FROM {t}")
    return _union_sql(parts)


def _distinct_counts_sql() -> str:
    return _union_sql(
        f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", count(DISTINCT {_q(f.name)}) AS distinct_values FROM {t}"
        for t in RAW_TABLES
        for f in _raw_fields(t)
    )


def _column_profile_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        for f in _raw_fields(t):
            c = _q(f.name)
            parts.append(
                f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                f"count(DISTINCT {c}) AS distinct_values, count(*) AS total_rows, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS null_pct, "
                f"'{f.dataType.simpleString()}' AS data_type, COALESCE(CAST(min({c}) AS VARCHAR), 'N/A') AS example FROM {t}"
            )
    return _union_sql(parts)


def _half_up_sql(part: str, whole: str) -> str:
    return f"CAST((20000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 100.0"


def _completeness_report_sql() -> str:
    parts = []
    for f in _raw_fields("title_akas"):
        c = _q(f.name)
        miss = f"{c} IS NULL OR {c} = '\\N'" if _is_text(f.dataType) else f"{c} IS NULL"
        empty = f"count(*) FILTER (WHERE {c} = '')" if _is_text(f.dataType) else "CAST(0 AS BIGINT)"
        m = f"count(*) FILTER (WHERE {miss})"
        parts.append(
            f"SELECT '{f.name}' AS \"column\", {m} AS null_count, count(*) - {m} AS non_null_count, "
            f"{_half_up_sql(m, 'count(*)')} AS null_pct, {empty} AS empty_count FROM title_akas"
        )
    return _union_sql(parts)


def _null_rate_by_group_sql() -> str:
    parts = []
    for c in ("startYear", "endYear", "runtimeMinutes"):
        m = f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '\\N')"
        parts.append(
            f"SELECT titleType, '{c}' AS \"column\", {m} AS missing, count(*) AS total, "
            f"{_half_up_sql(m, 'count(*)')} AS missing_pct FROM title_basics GROUP BY titleType"
        )
    return _union_sql(parts)


def _null_patterns_sql() -> str:
    parts = []
    for t, a, b in NULL_PATTERN_PAIRS:
        ma = f"({a} IS NULL OR {a} = '\\N')"
        mb = f"({b} IS NULL OR {b} = '\\N')"
        parts.append(
            f"SELECT '{t}' AS \"table\", '{a}' AS column_a, '{b}' AS column_b, "
            f"count(*) FILTER (WHERE {ma} AND NOT {mb}) AS only_a, count(*) FILTER (WHERE NOT {ma} AND {mb}) AS only_b, "
            f"count(*) FILTER (WHERE {ma} AND {mb}) AS both, count(*) FILTER (WHERE NOT {ma} AND NOT {mb}) AS neither, "
            f"CAST(count(*) FILTER (WHERE {ma} OR {mb}) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS either_pct FROM {t}"
        )
    return _union_sql(parts)


def _summary_stats_sql() -> str:
    parts = []
    for t, c, scale in SUMMARY_COLUMNS:
        x = f"CAST(CAST({c} AS DECIMAL(20,6)) * {scale} AS HUGEINT)"
        parts.append(
            f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count({c}) AS count, "
            f"CAST(sum({x}) AS DOUBLE) / {float(scale)} / CAST(count({c}) AS DOUBLE) AS mean, "
            f"CASE WHEN count({c}) > 1 THEN sqrt(CAST(count({c}) * sum({x} * {x}) - sum({x}) * sum({x}) AS DOUBLE) "
            f"/ CAST(count({c}) * (count({c}) - 1) AS DOUBLE)) / {float(scale)} END AS stddev, "
            f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
        )
    return _union_sql(parts)


def _duplicate_rows_sql() -> str:
    return _union_sql(
        f"SELECT '{t}' AS \"table\", count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
        f"AS duplicate_rows FROM {t}"
        for t in RAW_TABLES
    )


def _catalog_quality_report_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        fields = _raw_fields(t)
        miss = " + ".join(
            f"CAST(({_q(f.name)} IS NULL" + (f" OR {_q(f.name)} = '\\N'" if _is_text(f.dataType) else "") + ") AS BIGINT)"
            for f in fields
        )
        keys = ", ".join(RAW_KEYS[t])
        parts.append(
            f"SELECT '{t}' AS \"table\", count(*) AS row_count, CAST({len(fields)} AS INTEGER) AS column_count, "
            f"CAST(COALESCE(sum({miss}), 0) AS BIGINT) AS missing_cells, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
            f"(SELECT count(*) FROM (SELECT {keys} FROM {t} GROUP BY {keys} HAVING count(*) > 1)) AS duplicate_keys FROM {t}"
        )
    return _union_sql(parts)


def _histogram_sql(source: str, value: str, scale: int, bins: int, by: str | None) -> str:
    g = f"{by}, " if by else ""
    gj = f" USING ({by})" if by else " ON TRUE"
    return f"""
, v AS (SELECT {g}CAST({value} * {scale} AS BIGINT) AS x, CAST({value} AS DOUBLE) AS d FROM {source} WHERE {value} IS NOT NULL),
st AS (
    SELECT {g}min(x) AS lo, max(x) AS hi, min(d) AS mn, max(d) AS mx,
           CASE WHEN max(x) = min(x) THEN 1 ELSE {bins} END AS nb
    FROM v {"GROUP BY " + by if by else ""}
),
c AS (
    SELECT {g}CAST(CASE WHEN st.hi = st.lo THEN 1 ELSE least((st.nb * (v.x - st.lo)) // (st.hi - st.lo) + 1, st.nb) END AS INTEGER) AS bin,
           count(*) AS n
    FROM v JOIN st{gj} GROUP BY ALL
),
grid AS (
    SELECT {g}CAST(b.i AS INTEGER) AS bin,
           st.mn + CAST(b.i - 1 AS DOUBLE) * ((st.mx - st.mn) / CAST(st.nb AS DOUBLE)) AS lower,
           st.mn + CAST(b.i AS DOUBLE) * ((st.mx - st.mn) / CAST(st.nb AS DOUBLE)) AS upper
    FROM st, range(1, {bins} + 1) AS b(i) WHERE b.i <= st.nb
)
SELECT {g}grid.bin, grid.lower, grid.upper, COALESCE(c.n, 0) AS count
FROM grid LEFT JOIN c USING ({g}bin)
"""


def _labelled_bins_sql() -> str:
    parts = []
    for zoom, edges in VOTE_ZOOMS.items():
        for lo, hi in zip(edges[:-1], edges[1:]):
            up = "NULL" if math.isinf(hi) else str(int(hi))
            cond = f"numVotes > {int(lo)}" + ("" if math.isinf(hi) else f" AND numVotes <= {int(hi)}")
            parts.append(
                f"SELECT '{zoom}' AS zoom, CAST({int(lo)} AS BIGINT) AS lower, CAST({up} AS BIGINT) AS upper, "
                f"count(*) FILTER (WHERE {cond}) AS count FROM ratings WHERE numVotes IS NOT NULL"
            )
    return CLEANED_TABLES_SQL + _union_sql(parts)


TABLE_SHAPE_SQL = _table_shape_sql()
MISSING_COUNTS_SQL = _missing_counts_sql()
NAN_COUNTS_SQL = _nan_counts_sql()
DISTINCT_COUNTS_SQL = _distinct_counts_sql()
COLUMN_PROFILE_SQL = _column_profile_sql()
COMPLETENESS_REPORT_SQL = _completeness_report_sql()
NULL_RATE_BY_GROUP_SQL = _null_rate_by_group_sql()
NULL_PATTERNS_SQL = _null_patterns_sql()
SUMMARY_STATS_SQL = _summary_stats_sql()
DUPLICATE_ROWS_SQL = _duplicate_rows_sql()
CATALOG_QUALITY_REPORT_SQL = _catalog_quality_report_sql()
ROWS_WITH_MISSING_SQL = r"""
SELECT * FROM name_basics
WHERE (primaryProfession IS NULL OR primaryProfession = '\N')
  AND knownForTitles IS NOT NULL AND knownForTitles <> '\N'
"""
VALUE_RANGES_SQL = CLEANED_TABLES_SQL + """
SELECT 'startYear' AS "column", min(startYear) AS min_value, max(startYear) AS max_value FROM basics
UNION ALL
SELECT 'endYear' AS "column", min(endYear) AS min_value, max(endYear) AS max_value FROM basics
"""
DUPLICATE_KEYS_SQL = """
SELECT tconst, count(*) AS occurrences FROM title_episode GROUP BY tconst HAVING count(*) > 1
"""
VALUE_COUNTS_SQL = """
SELECT category, count(*) AS count FROM title_principals GROUP BY category
"""
BUSIEST_PEOPLE_SQL = """
SELECT nconst, count(*) AS credits FROM title_principals GROUP BY nconst ORDER BY credits DESC, nconst ASC LIMIT 15
"""
DISTINCT_VALUES_SQL = """
SELECT DISTINCT seasonNumber FROM title_episode WHERE seasonNumber IS NOT NULL ORDER BY seasonNumber DESC LIMIT 20
"""
ROWS_AT_MAX_SQL = """
SELECT * FROM title_basics WHERE isAdult = (SELECT max(isAdult) FROM title_basics)
"""
COUNTRY_COVERAGE_SQL = CLEANED_TABLES_SQL + """
, s AS (
    SELECT country, count(*) AS alias_rows, count(DISTINCT titleId) AS distinct_titles
    FROM akas WHERE country NOT IN ('XWW', 'XWG', 'Unknown') GROUP BY country
),
r AS (
    SELECT *, row_number() OVER (ORDER BY alias_rows DESC, country) AS rr,
              row_number() OVER (ORDER BY distinct_titles DESC, country) AS tr FROM s
)
SELECT country, alias_rows, distinct_titles,
       CAST(CASE WHEN rr <= 20 THEN rr END AS INTEGER) AS rows_rank,
       CAST(CASE WHEN tr <= 20 THEN tr END AS INTEGER) AS titles_rank
FROM r WHERE rr <= 20 OR tr <= 20
"""
LIST_LENGTHS_SQL = CLEANED_TABLES_SQL + """
SELECT nconst, primaryName, CAST(len(primaryProfession) AS INTEGER) AS profession_count FROM names
WHERE len(primaryProfession) = 1
"""
DISTINCT_MEMBERS_SQL = CLEANED_TABLES_SQL + """
SELECT 'directors' AS "column", (SELECT count(DISTINCT d) FROM (SELECT unnest(directors) AS d FROM crew)) AS distinct_members,
       CAST((SELECT count(DISTINCT d) FROM (SELECT unnest(directors) AS d FROM crew)) AS DOUBLE) * 100.0
           / CAST((SELECT count(*) FROM crew) AS DOUBLE) AS pct_of_rows
UNION ALL
SELECT 'writers', (SELECT count(DISTINCT d) FROM (SELECT unnest(writers) AS d FROM crew)),
       CAST((SELECT count(DISTINCT d) FROM (SELECT unnest(writers) AS d FROM crew)) AS DOUBLE) * 100.0
           / CAST((SELECT count(*) FROM crew) AS DOUBLE)
"""
EQUAL_SETS_SHARE_SQL = CLEANED_TABLES_SQL + """
SELECT count(*) FILTER (WHERE directors IS NOT NULL AND writers IS NOT NULL
                        AND list_sort(list_distinct(directors)) = list_sort(list_distinct(writers))) AS equal_rows,
       count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE directors IS NOT NULL AND writers IS NOT NULL
                             AND list_sort(list_distinct(directors)) = list_sort(list_distinct(writers))) AS DOUBLE)
           * 100.0 / CAST(count(*) AS DOUBLE) AS pct
FROM crew
"""
TOP_MEMBERS_SQL = CLEANED_TABLES_SQL + """
SELECT "column", member, mentions, CAST(rank AS INTEGER) AS rank FROM (
    SELECT "column", member, mentions, row_number() OVER (PARTITION BY "column" ORDER BY mentions DESC, member) AS rank
    FROM (
        SELECT 'directors' AS "column", m AS member, count(*) AS mentions FROM (SELECT unnest(directors) AS m FROM crew) GROUP BY m
        UNION ALL
        SELECT 'writers', m, count(*) FROM (SELECT unnest(writers) AS m FROM crew) GROUP BY m
    )
) WHERE rank <= 50
"""
DUAL_ROLE_PEOPLE_SQL = CLEANED_TABLES_SQL + """
, w AS (SELECT m AS person, count(*) AS writer_mentions FROM (SELECT unnest(writers) AS m FROM crew) GROUP BY m),
d AS (SELECT m AS person, count(*) AS director_mentions FROM (SELECT unnest(directors) AS m FROM crew) GROUP BY m)
SELECT person, writer_mentions, director_mentions, writer_mentions + director_mentions AS count
FROM w JOIN d USING (person) ORDER BY count DESC, person ASC LIMIT 50
"""
SEQUENCE_GAPS_SQL = """
SELECT "column", value FROM (
    SELECT "column", value, lag(value) OVER w AS p, lead(value) OVER w AS nx FROM (
        SELECT DISTINCT 'seasonNumber' AS "column", seasonNumber AS value FROM title_episode WHERE seasonNumber IS NOT NULL
        UNION ALL
        SELECT DISTINCT 'episodeNumber', episodeNumber FROM title_episode WHERE episodeNumber IS NOT NULL
    ) WINDOW w AS (PARTITION BY "column" ORDER BY value)
) WHERE (p IS NOT NULL AND value - p > 2) OR (nx IS NOT NULL AND nx - value > 2)
"""
_LIMIT_CASE = """CASE titleType
    WHEN 'short' THEN 30 WHEN 'tvShort' THEN 30
    WHEN 'tvSeries' THEN 60 WHEN 'tvMiniSeries' THEN 60 WHEN 'tvEpisode' THEN 60
    WHEN 'video' THEN 100 WHEN 'videoGame' THEN 150
    WHEN 'movie' THEN 180 WHEN 'tvMovie' THEN 180 WHEN 'tvSpecial' THEN 180 END"""
LIMIT_VIOLATION_RATES_SQL = CLEANED_TABLES_SQL + f"""
, t AS (SELECT titleType, runtimeMinutes, {_LIMIT_CASE} AS lim FROM basics)
SELECT titleType, count(*) FILTER (WHERE runtimeMinutes > lim) AS violations, count(*) AS total,
       {_half_up_sql("count(*) FILTER (WHERE runtimeMinutes > lim)", "count(*)")} AS pct
FROM t WHERE lim IS NOT NULL GROUP BY titleType HAVING count(*) FILTER (WHERE runtimeMinutes > lim) > 0
"""
_WITHIN_LIMIT_SQL = CLEANED_TABLES_SQL + f"""
, within AS (SELECT * FROM basics WHERE runtimeMinutes IS NOT NULL AND runtimeMinutes <= {_LIMIT_CASE})
"""
CENTRAL_TENDENCY_SQL = _WITHIN_LIMIT_SQL + """
, m AS (
    SELECT titleType, runtimeMinutes AS mode FROM (
        SELECT titleType, runtimeMinutes,
               row_number() OVER (PARTITION BY titleType ORDER BY count(*) DESC, runtimeMinutes ASC) AS rn
        FROM within GROUP BY titleType, runtimeMinutes
    ) WHERE rn = 1
)
SELECT w.titleType, count(*) AS count, CAST(sum(runtimeMinutes) AS DOUBLE) / count(*) AS mean,
       CAST(quantile_cont(runtimeMinutes, 0.5) AS DOUBLE) AS median, CAST(any_value(m.mode) AS INTEGER) AS mode
FROM within w JOIN m USING (titleType) GROUP BY w.titleType
"""
HISTOGRAM_SQL = CLEANED_TABLES_SQL + _histogram_sql("ratings", "averageRating", 10, 30, None)
RUNTIME_HISTOGRAM_BY_TYPE_SQL = _WITHIN_LIMIT_SQL + _histogram_sql("within", "runtimeMinutes", 1, 20, "titleType")
LABELLED_BINS_SQL = _labelled_bins_sql()
DENSITY_CURVE_SQL = CLEANED_TABLES_SQL + """
, v AS (SELECT averageRating AS x FROM ratings WHERE averageRating IS NOT NULL),
st AS (
    SELECT count(*) AS n, CAST(min(x) AS DOUBLE) AS mn, CAST(max(x) AS DOUBLE) AS mx,
           sqrt(CAST(count(*) * sum(CAST(x * 10 AS BIGINT) * CAST(x * 10 AS BIGINT)) - sum(CAST(x * 10 AS BIGINT)) * sum(CAST(x * 10 AS BIGINT)) AS DOUBLE)
                / CAST(count(*) * (count(*) - 1) AS DOUBLE)) / 10.0 AS s
    FROM v HAVING count(*) >= 2
),
h AS (SELECT *, s * pow(CAST(n AS DOUBLE), -0.2) AS h FROM st WHERE s > 0),
w AS (SELECT CAST(x AS DOUBLE) AS x, count(*) AS w FROM v GROUP BY x),
p AS (SELECT CAST(g.i AS INTEGER) AS i, h.mn + CAST(g.i AS DOUBLE) * (h.mx - h.mn) / 99.0 AS point, h.n, h.h
      FROM h, range(0, 100) AS g(i))
SELECT p.i, p.point,
       round(sum(CAST(w.w AS DOUBLE) * exp(-(((p.point - w.x) / p.h) * ((p.point - w.x) / p.h)) / 2.0))
             / (CAST(p.n AS DOUBLE) * p.h * sqrt(2 * pi())), 6) AS density
FROM p, w GROUP BY p.i, p.point, p.n, p.h
"""
NORMALIZE_MISSING_SQL = r"""
SELECT titleId, ordering, NULLIF(title, '\N') AS title,
       COALESCE(NULLIF(region, '\N'), 'Unknown') AS region, COALESCE(NULLIF(language, '\N'), 'Unknown') AS language,
       NULLIF(types, '\N') AS types, NULLIF(attributes, '\N') AS attributes, isOriginalTitle
FROM title_akas
"""
