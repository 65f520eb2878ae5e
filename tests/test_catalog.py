"""The catalog reads raw tables on first use; checkpoints go to the session's folder."""

from __future__ import annotations

from compare import data_dir
from screenlens.plans.catalog import Catalog
from screenlens.session import checkpoint_folder
from screenlens.sources.schemas import RAW_TABLES


def test_tables_are_read_on_first_use(spark):
    read = []
    base = Catalog.from_parquet(spark, data_dir("sf0.001"))

    def loader(name):
        def load():
            read.append(name)
            return base.raw(name)

        return load

    cat = Catalog(spark, {t: loader(t) for t in RAW_TABLES})
    cat.basics.join(cat.ratings, "tconst").count()
    assert sorted(read) == ["title_basics", "title_ratings"]
    cat.basics.count()
    assert sorted(read) == ["title_basics", "title_ratings"]


def test_checkpoint_folder_is_stable(spark):
    first = checkpoint_folder(spark)
    assert first and checkpoint_folder(spark) == first
    assert spark.sparkContext.getCheckpointDir() == first
