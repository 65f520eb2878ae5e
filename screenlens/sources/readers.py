"""Readers for the raw catalog tables.

The export is headed tab-separated text.  ``read_tsv_typed`` reads it with a
declared, all-nullable schema: every cell is read as text (quoting off, so a
title opening with a lone ``"`` cannot swallow the tabs after it) and then
converted with ``try_cast``, so an unparsable number becomes NULL instead of
failing the job or shifting columns.  Parquet copies of the raw tables are
read with ``read_parquet_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from screenlens.sources.schemas import RAW_SCHEMAS


def _text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def read_tsv_typed(spark: SparkSession, path: str, schema: StructType, quote: bool = False) -> DataFrame:
    """Read a headed TSV with a declared schema; unparsable cells become NULL.

    The missing-value marker stays as text in text columns, as the export
    writes it.  Set ``quote=True`` only for files written with quoting on.
    """
    reader = spark.read.option("sep", "\t").option("header", "true").option("mode", "PERMISSIVE")
    reader = reader.option("quote", '"' if quote else "")
    if quote:
        reader = reader.option("escape", '"')
    text = reader.schema(_text_schema(schema)).csv(path)
    return text.select(
        [
            F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed TSV and let Spark infer column types (exploration only)."""
    return spark.read.option("sep", "\t").option("header", "true").option("quote", "").option(
        "inferSchema", "true"
    ).csv(path)


def read_tsv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed TSV with every column as text."""
    return spark.read.option("sep", "\t").option("header", "true").option("quote", "").csv(path)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet``.

    Columns are aligned to the declared raw schema so that every later step
    sees the same names and types whatever wrote the file.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"table {name} has no column {f.name}")
        c = F.col(f.name)
        cols.append(c if have[f.name] == f.dataType else c.try_cast(f.dataType).alias(f.name))
    return df.select(cols)


def read_raw_tsv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of a TSV export folder, ``<folder>/<name>.tsv``."""
    return read_tsv_typed(spark, f"{folder.rstrip('/')}/{name}.tsv", RAW_SCHEMAS[name])
