"""Writers for results and cleaned tables, and the reader for cleaned exports.

CSV and TSV cannot hold arrays, so list columns are comma-joined first.
Writes go through Spark's committer in overwrite mode: a rerun replaces a
folder whole, and a run stopped part-way leaves no committed partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from screenlens.sources.schemas import MISSING


def flatten_lists(df: DataFrame, sep: str = ",") -> DataFrame:
    """Join every array column into text."""
    return df.select(
        [
            F.array_join(F.col(f.name), sep).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as a headed CSV folder, replacing what was there."""
    writer = flatten_lists(df).write.mode("overwrite").option("header", "true")
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a table as headed tab-separated text: NULL as the marker, no quoting.

    ``single_file`` gathers the output into one part file; use it only for
    tables small enough for one task.
    """
    out = flatten_lists(df)
    if single_file:
        out = out.repartition(1)
    (
        out.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .option("nullValue", MISSING)
        .option("emptyValue", "")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_tsv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_tsv`` back with its typed schema.

    The files are unquoted, so each line is split on tabs directly: the marker
    reads as NULL, an empty cell as empty text, and list columns are split on
    commas.  Header lines (one per part file) are dropped.
    """
    header = "\t".join(f.name for f in schema.fields)
    lines = spark.read.text(path).where(F.col("value") != F.lit(header))
    cells = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        cell = cells.getItem(i)
        c = F.when(cell != F.lit(MISSING), cell)
        if isinstance(f.dataType, ArrayType):
            cols.append(F.split(c, ",").alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return lines.select(cols)
