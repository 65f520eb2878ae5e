"""Cutting long or shared lineages.

A DataFrame used by several branches of one query is planned once per branch,
so its inputs are read once per branch.  ``cut_lineage`` writes it to the
session's checkpoint folder (shared by all executors) and continues from the
written copy: the inputs are read once, and a lost executor re-reads the copy
instead of recomputing it.  ``working_folder`` gives a job a folder there for
tables that it needs only while it runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from screenlens.session import checkpoint_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` now and return a DataFrame reading the checkpoint."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def working_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables in between, deleted at the end of the block."""
    folder = f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
