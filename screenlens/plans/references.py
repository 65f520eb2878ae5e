"""Do the ids in the raw tables lead to rows?

``reference_check`` counts, for every column that holds ids of titles or
people, how many of them a join would lose.  ``quarantine`` writes the raw rows
that hold such an id to tables of their own.  The raw tables stay as they are.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.columns import is_present
from screenlens.operators.lineage import cut_lineage
from screenlens.plans import clean
from screenlens.plans.catalog import Catalog
from screenlens.session import output_folder
from screenlens.sources.readers import read_parquet_table
from screenlens.sources.schemas import ID_LISTS, REFERENCES

#: The id column of each table referred to, and how the table is cleaned.
TARGETS = {
    "title_basics": ("tconst", clean.clean_title_basics),
    "name_basics": ("nconst", clean.clean_name_basics),
}


def _ids(column: str, cell: str | None = None) -> Column:
    """The ids in a cell of ``column`` as an array, empty when there are none; ``cell`` is its present name."""
    c = F.col(cell or column)
    members = F.split(c, ",") if column in ID_LISTS else F.array(c)
    return F.when(is_present(c), F.filter(members, lambda m: (m != "") & (m != clean.MISSING))).otherwise(
        F.array().cast("array<string>")
    )


def lost_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The ids without a row in the cleaned table they refer to.

    One row per ``table``, ``column`` and ``id`` with ``n``, the number of times
    it occurs, and ``in_raw``, whether the raw table has a row for it.  Equal ids
    of a column are counted before they are joined, so a frequent id is one row.
    """
    frames = []
    for target, (key, cleaned) in TARGETS.items():
        ids = [
            tables[table]
            .select(F.explode(_ids(column)).alias("id"))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table"), F.lit(column).alias("column"), "id", "n")
            for table, column, to in REFERENCES
            if to == target
        ]
        raw = tables[target]
        known = (
            raw.select(F.col(key).alias("id"), F.lit(False).alias("clean"))
            .unionByName(cleaned(raw).select(F.col(key).alias("id"), F.lit(True).alias("clean")))
            .groupBy("id")
            .agg(F.max("clean").alias("clean"))
        )
        found = functools.reduce(DataFrame.unionByName, ids).join(known, "id", "left")
        frames.append(
            found.where(~F.coalesce("clean", F.lit(False))).select(
                "table", "column", "id", "n", F.col("clean").isNotNull().alias("in_raw")
            )
        )
    return functools.reduce(DataFrame.unionByName, frames)


def reference_check(tables: Mapping[str, DataFrame], lost: DataFrame) -> DataFrame:
    """Per id column: its ids, and those without a row in the raw and in the cleaned target.

    ``lost`` is the result of ``lost_ids``.  Repeated ids count each time.
    """
    totals = []
    for name in dict.fromkeys(table for table, _, _ in REFERENCES):
        columns = [(column, target) for table, column, target in REFERENCES if table == name]
        sums = tables[name].agg(*[F.sum(F.size(_ids(column))).alias(column) for column, _ in columns])
        rows = [
            F.struct(
                F.lit(name).alias("table"),
                F.lit(column).alias("column"),
                F.lit(target).alias("target"),
                F.coalesce(F.col(column), F.lit(0)).cast("long").alias("ids"),
            )
            for column, target in columns
        ]
        totals.append(sums.select(F.inline(F.array(*rows))))
    missing = lost.groupBy("table", "column").agg(
        F.sum(F.when(~F.col("in_raw"), F.col("n"))).alias("_raw"), F.sum("n").alias("_clean")
    )
    # One row per id column on each side.
    return (
        functools.reduce(DataFrame.unionByName, totals)
        .join(F.broadcast(missing), ["table", "column"], "left")
        .select(
            "table",
            "column",
            "target",
            "ids",
            F.coalesce("_raw", F.lit(0)).cast("long").alias("missing_raw"),
            F.coalesce("_clean", F.lit(0)).cast("long").alias("missing_clean"),
        )
    )


def broken_rows(tables: Mapping[str, DataFrame], lost: DataFrame, name: str) -> DataFrame:
    """The rows of a raw table with an id that has no raw row, and ``broken_columns``, the columns at fault."""
    rows = tables[name]
    columns = [column for table, column, _ in REFERENCES if table == name]
    for i, column in enumerate(columns):
        ids = lost.where((F.col("table") == name) & (F.col("column") == column) & ~F.col("in_raw")).select("id")
        if column in ID_LISTS:
            cells = tables[name].select(F.col(column).alias("cell")).distinct()
            ids = cells.select("cell", F.explode(_ids(column, "cell")).alias("id")).join(ids, "id", "left_semi")
            ids = ids.select(F.col("cell").alias("id")).distinct()
        marks = ids.select(F.col("id").alias(f"_cell{i}"), F.lit(column).alias(f"_broken{i}"))
        rows = rows.join(marks, F.col(column) == F.col(f"_cell{i}"), "left")
    found = F.array_compact(F.array(*[F.col(f"_broken{i}") for i in range(len(columns))]))
    return rows.select(*tables[name].columns, found.alias("broken_columns")).where(F.size("broken_columns") > 0)


def quarantine(tables: Mapping[str, DataFrame], lost: DataFrame, out_dir: str) -> None:
    """Write the broken rows of each table to ``out_dir/<table>`` as Parquet, replacing those of an earlier run."""
    for name in dict.fromkeys(table for table, _, _ in REFERENCES):
        broken_rows(tables, lost, name).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def catalog_reference_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check the references of a folder of raw tables and set their broken rows aside."""
    catalog = Catalog.from_parquet(spark, folder)
    names = {table for reference in REFERENCES for table in (reference[0], reference[2])}
    tables = {n: catalog.raw(n) for n in names - {"title_awards"}}
    tables["title_awards"] = read_parquet_table(spark, folder, "title_awards")
    lost = cut_lineage(lost_ids(tables))
    quarantine(tables, lost, output_folder(spark, "quarantine", folder))
    return reference_check(tables, lost)


def _reference_check_sql() -> str:
    parts = []
    for table, column, target in REFERENCES:
        key, cleaned = ("tconst", "basics") if target == "title_basics" else ("nconst", "names")
        ids = f"unnest(string_split({column}, ','))" if column in ID_LISTS else column
        parts.append(
            f"""SELECT '{table}' AS "table", '{column}' AS "column", '{target}' AS target, count(*) AS ids,
       count(*) FILTER (WHERE id NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS missing_raw,
       count(*) FILTER (WHERE id NOT IN (SELECT {key} FROM {cleaned} WHERE {key} IS NOT NULL)) AS missing_clean
FROM (SELECT {ids} AS id FROM {table}) WHERE id IS NOT NULL AND id NOT IN ('', '\\N')"""
        )
    return clean.CLEANED_TABLES_SQL + "\nUNION ALL\n".join(parts)


CATALOG_REFERENCE_CHECK_SQL = _reference_check_sql()
