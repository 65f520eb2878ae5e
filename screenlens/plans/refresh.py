"""Tables and results that are kept current as exports and rows arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenlens.functions.columns import tenths
from screenlens.plans import clean
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL
from screenlens.session import output_folder
from screenlens.sources.schemas import RAW_KEYS, RAW_SCHEMAS

# How a row of a stored table came about.  Removed ones are kept for the record only.
KINDS = ("added", "removed", "changed", "unchanged")


class StoredTable:
    """A table kept under ``path`` as each numbered export left it, with every row's kind of change.

    Each export is one folder, parted by kind: all but ``removed`` are the
    table's rows, all but ``unchanged`` are what the export did to them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path = spark, path
        self.columns = schema.fieldNames()
        self.schema = StructType(schema.fields).add("export", "long").add("kind", "string")
        # An empty export before all others, so that there is always one to read.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/export=-1/kind=unchanged")

    def _export(self, before: int | None = None) -> DataFrame:
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        known = stored if before is None else stored.where(F.col("export") < before)
        last = known.agg(F.max("export")).first()[0]
        return stored.where(F.col("export") == (-1 if last is None else last))

    def rows(self, before: int | None = None) -> DataFrame:
        """The table after the last export, or after the last one numbered below ``before``."""
        return self._export(before).where("kind <> 'removed'").select(self.columns)

    def changes(self) -> DataFrame:
        """The rows that the last export added, removed or changed, with their ``kind``."""
        return self._export().where("kind <> 'unchanged'").select("kind", *self.columns)

    def counts(self) -> DataFrame:
        """One row: how many rows of each kind the last export has."""
        return self._export().agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS])

    def compared(self, export: DataFrame, keys: Sequence[str], number: int) -> DataFrame:
        """The rows before export ``number`` and those of ``export``, one per key, with their ``kind``.

        Both are grouped by key together, which shuffles each row once.  Repeats
        are reduced before that, so no key is hot.
        """
        rest = [c for c in self.columns if c not in keys]
        row = F.struct(*rest) if rest else F.lit(True)
        old = self.rows(before=number).withColumn("_new", F.lit(False))
        both = old.union(export.select(*self.columns).withColumn("_new", F.lit(True)))
        met = both.groupBy(*keys).agg(
            F.max(F.when(~F.col("_new"), row)).alias("old"), F.max(F.when(F.col("_new"), row)).alias("new")
        )
        kind = (
            F.when(F.col("old").isNull(), "added")
            .when(F.col("new").isNull(), "removed")
            .when(F.col("old") == F.col("new"), "unchanged")  # structs with NULL in the same fields are equal
            .otherwise("changed")
        )
        met = met.select(*keys, F.coalesce("new", "old").alias("row"), kind.alias("kind"))
        return met.select(*[F.col(c) if c in keys else F.col("row")[c].alias(c) for c in self.columns], "kind")

    def apply(self, export: DataFrame, keys: Sequence[str], number: int) -> None:
        """Bring the table to the rows of ``export``.

        Rows match by ``keys``; of rows with equal keys the largest is kept, so
        exact repeats count once.  An export that was cut off is applied again
        under its number: it is compared with the same rows as before and replaces
        what the first try left.
        """
        rows = self.compared(export, keys, number).write.mode("overwrite").option("compression", "zstd")
        rows.partitionBy("kind").parquet(f"{self.path}/export={number}")


def refresh_catalog(
    tables: Mapping[str, DataFrame], path: str, number: int, keys: Mapping[str, Sequence[str]] = RAW_KEYS
) -> DataFrame:
    """Bring the catalog stored under ``path`` up to date with an export; the changes counted per table.

    ``number`` tells exports apart and grows with time, such as 20250131.  The
    changed rows themselves are ``StoredTable.changes``.  To apply the same export
    again under a later number changes nothing.
    """
    report = None
    for name, export in tables.items():
        table = StoredTable(export.sparkSession, f"{path}/{name}", export.schema)
        table.apply(export, keys[name], number)
        counted = table.counts().select(F.lit(name).alias("table"), *KINDS)
        report = counted if report is None else report.union(counted)
    return report


TOTALS = "genre string, titles long, tenths long, batch long"


def refresh_genre_ratings(arrivals: DataFrame, basics: DataFrame, path: str) -> DataFrame:
    """Add newly arrived ratings to the genre totals stored under ``path``; the means that follow.

    ``arrivals`` is a stream of cleaned ratings.  All that has arrived since the
    last run is read, in batches, and then the stream stops.  Each batch writes
    the totals after it beside those before it.  One that is cut off and comes
    again starts from the same totals, so no rating is lost or counted twice.
    An exact copy of a row changes nothing: the stream remembers the rows seen.
    Ratings that are NULL or of titles not in ``basics`` don't count.
    """
    spark, store = basics.sparkSession, f"{path}/totals"
    genres = basics.select("tconst", F.array_distinct("genres").alias("genres"))
    spark.createDataFrame([], TOTALS).drop("batch").write.mode("ignore").parquet(f"{store}/batch=-1")

    def stored() -> DataFrame:
        return spark.read.schema(TOTALS).parquet(store)

    def add(batch: DataFrame, number: int) -> None:
        last = stored().where(F.col("batch") < number).agg(F.max("batch")).first()[0]
        before = stored().where(F.col("batch") == (-1 if last is None else last)).drop("batch")
        rows = batch.join(genres, "tconst").select(F.explode("genres").alias("genre"), F.lit(1).alias("titles"), tenths("averageRating").alias("tenths"))
        totals = before.union(rows).groupBy("genre").agg(F.sum("titles").alias("titles"), F.sum("tenths").alias("tenths"))
        totals.coalesce(1).write.mode("overwrite").parquet(f"{store}/batch={number}")  # one row per genre

    rated = arrivals.where("averageRating is not null").dropDuplicates()
    query = rated.writeStream.foreachBatch(add).option("checkpointLocation", f"{path}/progress").trigger(availableNow=True)
    query.start().awaitTermination()
    last = stored().agg(F.max("batch")).first()[0]
    mean = F.col("tenths").cast("double") / (F.col("titles") * 10).cast("double")
    return stored().where(F.col("batch") == (-1 if last is None else last)).select("genre", "titles", mean.alias("avg_rating"))


def genre_ratings_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored totals up to date with the ratings in ``folder``."""
    # The pattern finds the table as one file and as a folder of files.
    stream = spark.readStream.schema(RAW_SCHEMAS["title_ratings"]).parquet(f"{folder.rstrip('/')}/title_ratings.parquet*")
    basics = Catalog.from_parquet(spark, folder).basics
    return refresh_genre_ratings(clean.clean_title_ratings(stream), basics, output_folder(spark, "genre-ratings", folder))


GENRE_RATINGS_REFRESH_SQL = CLEANED_TABLES_SQL + """
SELECT genre, count(*) AS titles, CAST(sum(averageRating) AS DOUBLE) / count(*) AS avg_rating
FROM (SELECT DISTINCT tconst, unnest(genres) AS genre FROM basics)
JOIN (SELECT DISTINCT * FROM ratings WHERE averageRating IS NOT NULL) USING (tconst)
GROUP BY genre
"""
