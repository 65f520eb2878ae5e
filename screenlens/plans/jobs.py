"""Batch jobs: raw export in, cleaned tables and showcase reports out.

``showcase_report`` is the catalog's main batch: it cleans each raw table once
into Parquet (cutting the lineage, so the de-duplication shuffles run once and
the queries read columnar files with pushdown), computes the six showcase
results, writes each once as a headed CSV folder, logs the first rows and
returns the row counts, both read back from what was written.

``clean_catalog_export`` writes every cleaned table as headed tab-separated
text, confirms that it reads back to the same rows and returns raw and exported
row counts.

Run from the command line::

    python -m screenlens.plans.jobs showcase --raw DIR --out DIR [--tsv]
    python -m screenlens.plans.jobs export --raw DIR --out DIR [--single-file]
"""

from __future__ import annotations

import argparse
import functools
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from screenlens.operators.lineage import working_folder
from screenlens.plans import people, regions, titles
from screenlens.plans.catalog import Catalog
from screenlens.session import output_folder
from screenlens.sources.schemas import CLEAN_SCHEMAS, EXPORT_TABLES
from screenlens.sources.sinks import read_tsv_export, write_csv, write_tsv

log = logging.getLogger(__name__)

# Output folder of each showcase result.
SHOWCASE_FOLDERS: tuple[str, ...] = (
    "top_comedy_movies",
    "director_career_rating_trends",
    "high_rated_films_associated_actors",
    "language_rating_trends",
    "top_genres_average_rating_over_decades",
    "actors_in_low_rated_popular_films",
)


# Columns of the cleaned tables that the showcase batch keeps for its results.
# Episodes are cleaned with the rest, so a damaged table stops the batch before
# it replaces any result.
SHOWCASE_COLUMNS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst", "titleType", "primaryTitle", "startYear", "genres"),
    "title_ratings": ("tconst", "averageRating", "numVotes"),
    "title_akas": ("titleId", "ordering", "region", "language"),
    "title_principals": ("tconst", "ordering", "nconst", "category"),
    "title_crew": ("tconst", "directors"),
    "title_episode": ("tconst", "parentTconst"),
    "name_basics": ("nconst", "primaryName"),
}


def run_concurrently(actions, max_workers: int = 8) -> None:
    """Run independent Spark actions from several threads.

    Each action is a separate Spark job; submitting them together lets the
    scheduler fill the cluster when single jobs are too small to use it all.
    Errors are raised after every action has finished.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(actions)))) as pool:
        futures = [pool.submit(a) for a in actions]
    for f in futures:
        f.result()


def materialize_cleaned(catalog: Catalog, folder: str, columns: dict[str, tuple[str, ...]] | None = None) -> Catalog:
    """Write cleaned tables as Parquet and return a catalog reading them.

    ``columns`` maps each table to write to the columns to keep (default: all
    seven tables, every column).  The written tables replace the cleaning
    plans, so later queries start from columnar files instead of re-running
    the cleaning; they also cut the lineage, so a lost executor never forces
    the cleaning to run again.  The writes run as concurrent jobs.
    """
    spark = catalog.spark
    wanted = columns or {name: tuple(catalog.cleaned(name).columns) for name in EXPORT_TABLES}
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in wanted}
    run_concurrently(
        functools.partial(
            lambda df, path: df.write.mode("overwrite").parquet(path),
            catalog.cleaned(name).select(*wanted[name]),
            path,
        )
        for name, path in paths.items()
    )
    cleaned = {name: spark.read.parquet(path) for name, path in paths.items()}
    return Catalog.from_cleaned(spark, catalog.raw_tables(), cleaned)


def showcase_results(catalog: Catalog, as_of_year: int | None = None) -> dict[str, DataFrame]:
    """The six showcase results, keyed by output folder name."""
    c = catalog
    trends = people.director_rating_trends(c.crew, c.basics, c.ratings, c.names, top_n=10)
    return {
        "top_comedy_movies": titles.top_genre_movies_per_year(c.basics, c.ratings, c.akas),
        "director_career_rating_trends": people.director_rating_trends_report(trends),
        "high_rated_films_associated_actors": regions.blockbuster_actors_by_region(
            c.akas, c.ratings, c.principals, c.names, top_n=100
        ),
        "language_rating_trends": regions.language_rating_trends(c.basics, c.ratings, c.akas, as_of_year=as_of_year),
        "top_genres_average_rating_over_decades": titles.top_genres_by_decade(c.basics, c.ratings, top_n=5),
        "actors_in_low_rated_popular_films": people.actors_in_popular_flops(
            c.ratings, c.principals, c.names, max_rating=5.0, top_n=5000
        ),
    }


def showcase_report(catalog: Catalog, out_dir: str, as_of_year: int | None = None, preview: int = 5) -> DataFrame:
    """Clean once, write the six showcase results as CSV folders, return their sizes.

    The cleaned columns the results need are written to Parquet once and deleted
    after the last result.  Each result is computed once and written in
    overwrite mode to ``out_dir/<folder>``; the six writes run as concurrent
    Spark jobs, and a rerun rewrites every folder whole.  The first ``preview``
    rows of each written result go to the log.  The returned DataFrame
    (``result``, ``rows``) counts the data rows read back from the written
    folders.
    """
    spark = catalog.spark
    out = out_dir.rstrip("/")
    with working_folder(spark, "cleaned") as staging:
        results = showcase_results(materialize_cleaned(catalog, staging, SHOWCASE_COLUMNS), as_of_year)
        run_concurrently(functools.partial(write_csv, df, f"{out}/{folder}") for folder, df in results.items())
    counts = []
    for folder in SHOWCASE_FOLDERS:
        # Read back with the known columns, so no job is needed to find the header.
        schema = StructType([StructField(c, StringType(), True) for c in results[folder].columns])
        written = spark.read.schema(schema).option("header", "true").csv(f"{out}/{folder}")
        for row in written.take(preview):
            log.info("%s: %s", folder, row.asDict())
        counts.append(
            written.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(folder).alias("result"), F.col("rows").cast("long").alias("rows")
            )
        )
    return functools.reduce(DataFrame.unionByName, counts)


def showcase_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The showcase batch over a folder of raw Parquet tables.

    Results go to a folder under the session's shared one that a rerun replaces.
    """
    catalog = Catalog.from_parquet(spark, folder)
    return showcase_report(catalog, output_folder(spark, "showcase", folder), as_of_year=regions.AS_OF_YEAR)


def _checksums(df: DataFrame) -> list[Column]:
    """The number of rows and two sums of their hashes: equal for the same rows in any order.

    Hashes skip NULLs and the bounds of lists, so these go in as well.
    """
    bounds = [F.coalesce(F.size(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name).isNotNull().cast("int"), F.lit(-1)) for f in df.schema.fields]
    hashes = [F.xxhash64(F.lit(seed), *bounds, *df.columns).cast("decimal(20,0)") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *[F.sum(h).alias(f"sum{i}") for i, h in enumerate(hashes)]]


def _write_checked(df: DataFrame, path: str, single_file: bool) -> dict:
    """Write a table as TSV; the checksums of the rows as they were written."""
    seen = Observation()
    write_tsv(df.observe(seen, *_checksums(df)), path, single_file=single_file)
    return seen.get


def clean_catalog_export(catalog: Catalog, out_dir: str, single_file: bool = False) -> DataFrame:
    """Write every cleaned table as headed TSV in ``out_dir/<raw table>``.

    Every export is read back and compared with the rows that were written, by
    checksums that need no shuffle.  Where these differ, ``export_differences``
    counts the rows that do, and the job fails if there are any.  Returns
    ``table``, ``raw_rows`` and ``clean_rows`` (rows read back for that
    comparison from the written folder with the cleaned schema).
    """
    spark = catalog.spark
    out = out_dir.rstrip("/")
    written: dict[str, dict] = {}

    def export(name: str) -> None:
        written[name] = _write_checked(catalog.cleaned(name), f"{out}/{name}", single_file)

    run_concurrently(functools.partial(export, name) for name in EXPORT_TABLES)
    back = {name: read_tsv_export(spark, f"{out}/{name}", CLEAN_SCHEMAS[name]).select(catalog.cleaned(name).columns) for name in EXPORT_TABLES}
    found = {name: df.agg(*_checksums(df)).first().asDict() for name, df in back.items()}
    if found != written:
        wrong = export_differences(catalog, out).where("only_cleaned > 0 OR only_exported > 0").collect()
        if wrong:
            raise RuntimeError(f"exports differ from their cleaned tables: {[row.asDict() for row in wrong]}")
    frames = [
        catalog.raw(name)
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .select(F.lit(name).alias("table"), "raw_rows", F.lit(found[name]["rows"]).cast("long").alias("clean_rows"))
        for name in EXPORT_TABLES
    ]
    return functools.reduce(DataFrame.unionByName, frames)


def export_differences(catalog: Catalog, out_dir: str) -> DataFrame:
    """Rows that differ between each cleaned table and its TSV export.

    One row per table with the number of rows only in the cleaned table and
    only in the export, counted as multisets: both sides are grouped on all
    columns and the group counts compared with a null-safe full outer join.
    Both are zero for a faithful export.
    """
    spark = catalog.spark
    frames = []
    for name in EXPORT_TABLES:
        cleaned = catalog.cleaned(name)
        cols = cleaned.columns
        back = read_tsv_export(spark, f"{out_dir.rstrip('/')}/{name}", CLEAN_SCHEMAS[name]).select(cols)
        a = cleaned.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
        b = back.groupBy(*cols).agg(F.count(F.lit(1)).alias("_b"))
        b = b.select(*[F.col(c).alias(f"_r_{c}") for c in cols], "_b")
        cond = functools.reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[f"_r_{c}"]) for c in cols])
        diff = a.join(b, cond, "full_outer").select(
            F.coalesce(F.col("_a"), F.lit(0)).alias("_a"), F.coalesce(F.col("_b"), F.lit(0)).alias("_b")
        )
        frames.append(
            diff.agg(
                F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0)).alias("only_cleaned"),
                F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0)).alias("only_exported"),
            ).select(F.lit(name).alias("table"), "only_cleaned", "only_exported")
        )
    return functools.reduce(DataFrame.unionByName, frames)


def clean_catalog_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned catalog of a raw Parquet folder to a folder that a rerun replaces."""
    catalog = Catalog.from_parquet(spark, folder)
    return clean_catalog_export(catalog, output_folder(spark, "export", folder))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="screenlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["showcase", "export"])
    parser.add_argument("--raw", required=True, help="folder of the raw export")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--tsv", action="store_true", help="raw tables are <table>.tsv files, not Parquet")
    parser.add_argument("--single-file", action="store_true", help="one part file per exported table")
    parser.add_argument("--as-of-year", type=int, default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"screenlens-{args.job}").getOrCreate()
    catalog = Catalog.from_tsv(spark, args.raw) if args.tsv else Catalog.from_parquet(spark, args.raw)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    if args.job == "showcase":
        result = showcase_report(catalog, args.out, as_of_year=args.as_of_year)
    else:
        result = clean_catalog_export(catalog, args.out, single_file=args.single_file)
    result.show(truncate=False)


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _showcase_report_sql() -> str:
    trends = people.DIRECTOR_RATING_TRENDS_SQL
    results = {
        "top_comedy_movies": _count_of(titles.TOP_GENRE_MOVIES_PER_YEAR_SQL),
        "director_career_rating_trends": f"(SELECT count(DISTINCT period_start) FROM ({trends}))",
        "high_rated_films_associated_actors": _count_of(regions.BLOCKBUSTER_ACTORS_BY_REGION_SQL),
        "language_rating_trends": _count_of(regions.LANGUAGE_RATING_TRENDS_SQL),
        "top_genres_average_rating_over_decades": _count_of(titles.TOP_GENRES_BY_DECADE_SQL),
        "actors_in_low_rated_popular_films": _count_of(people.ACTORS_IN_POPULAR_FLOPS_SQL),
    }
    return "\nUNION ALL\n".join(f"SELECT '{k}' AS result, {v} AS rows" for k, v in results.items())


def _clean_catalog_export_sql() -> str:
    from screenlens.plans.clean import CLEANED_TABLES_SQL

    cte = {
        "title_basics": "basics",
        "title_ratings": "ratings",
        "title_akas": "akas",
        "title_principals": "principals",
        "title_crew": "crew",
        "title_episode": "episodes",
        "name_basics": "names",
    }
    parts = [
        f"SELECT '{t}' AS \"table\", (SELECT count(*) FROM {t}) AS raw_rows, (SELECT count(*) FROM {c}) AS clean_rows"
        for t, c in cte.items()
    ]
    return CLEANED_TABLES_SQL + "\nUNION ALL\n".join(parts)


# DuckDB statements of the jobs' returned row counts.
SHOWCASE_REPORT_SQL = _showcase_report_sql()
CLEAN_CATALOG_EXPORT_SQL = _clean_catalog_export_sql()


if __name__ == "__main__":
    main()
