"""Intermediate tables in the folder that all executors share.

A result that several later steps read is written once as Parquet.  That cuts
its lineage, so a lost executor re-reads files instead of recomputing, and it
gives the planner real sizes: a small table is broadcast, a large one is
joined by sorting, with skewed keys split.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from screenlens.session import checkpoint_folder


class Scratch:
    """A new folder of tables under the session's checkpoint folder.

    ``clear`` deletes them early; what is left goes when the Python process
    ends, since results may read it until then.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_folder(spark)}/tables-{uuid.uuid4().hex}"
        self.count = 0
        atexit.register(self._delete, self.folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` now; the DataFrame returned reads the written copy."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete every table written so far, once nothing reads them any more."""
        self._delete(self.folder)

    def _delete(self, path: str) -> None:
        try:
            jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
        except Exception:  # the session has ended: its own clean-up is all that is left
            pass


@contextmanager
def small_arrow_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Hand Python workers at most ``size`` of rows at once while the block runs its jobs."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
