"""The catalog: the raw export tables and their cleaned forms.

``Catalog.from_parquet(spark, folder)`` reads ``<folder>/<table>.parquet`` for
each raw table; ``Catalog.from_tsv`` reads a TSV export folder.  The cleaned
tables are built lazily, once per catalog object, so a job that runs several
queries on one catalog shares one plan per table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.plans import clean
from screenlens.sources.readers import read_parquet_table, read_raw_tsv_table
from screenlens.sources.schemas import RAW_TABLES


class Catalog:
    """Raw and cleaned catalog tables of one export."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame | Callable[[], DataFrame]]):
        """``raw`` maps each raw table name to a DataFrame or to a function making it.

        Functions are called on first use, so a query pays only for the tables
        it reads.
        """
        missing = [t for t in RAW_TABLES if t not in raw]
        if missing:
            raise ValueError(f"catalog lacks tables: {', '.join(missing)}")
        self.spark = spark
        self._raw = dict(raw)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Catalog":
        return cls(spark, {t: functools.partial(read_parquet_table, spark, folder, t) for t in RAW_TABLES})

    @classmethod
    def from_tsv(cls, spark: SparkSession, folder: str, countries: DataFrame | None = None) -> "Catalog":
        raw = {t: functools.partial(read_raw_tsv_table, spark, folder, t) for t in RAW_TABLES[:7]}
        raw["country_codes"] = (
            countries if countries is not None else functools.partial(read_raw_tsv_table, spark, folder, "country_codes")
        )
        return cls(spark, raw)

    @classmethod
    def from_cleaned(cls, spark: SparkSession, raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> "Catalog":
        """A catalog whose cleaned tables are given, e.g. read back from storage."""
        cat = cls(spark, raw)
        for name, attr in CLEANED_ATTRIBUTES.items():
            if name in cleaned:
                cat.__dict__[attr] = cleaned[name]
        return cat

    def raw(self, name: str) -> DataFrame:
        table = self._raw[name]
        if not isinstance(table, DataFrame):
            table = table()
            self._raw[name] = table
        return table

    def raw_tables(self) -> dict[str, DataFrame | Callable[[], DataFrame]]:
        """The raw tables as given: DataFrames, or functions not yet called."""
        return dict(self._raw)

    @cached_property
    def basics(self) -> DataFrame:
        return clean.clean_title_basics(self.raw("title_basics"))

    @cached_property
    def ratings(self) -> DataFrame:
        return clean.clean_title_ratings(self.raw("title_ratings"))

    @cached_property
    def akas(self) -> DataFrame:
        """Cleaned aliases; ``cleaned("title_akas")`` adds their country names."""
        return clean.clean_title_akas(self.raw("title_akas"))

    @cached_property
    def principals(self) -> DataFrame:
        return clean.clean_title_principals(self.raw("title_principals"))

    @cached_property
    def akas_rowwise(self) -> DataFrame:
        """Cleaned aliases with exact repeats kept, for set-style uses only."""
        return clean.clean_title_akas(self.raw("title_akas"), dedupe=False)

    @cached_property
    def principals_rowwise(self) -> DataFrame:
        """Cleaned credits with exact repeats kept, for set-style uses only."""
        return clean.clean_title_principals(self.raw("title_principals"), dedupe=False)

    @cached_property
    def episodes_rowwise(self) -> DataFrame:
        """Cleaned episodes with exact repeats kept, for set-style uses only."""
        return clean.clean_title_episode(self.raw("title_episode"), dedupe=False)

    @cached_property
    def crew(self) -> DataFrame:
        return clean.clean_title_crew(self.raw("title_crew"))

    @cached_property
    def episodes(self) -> DataFrame:
        return clean.clean_title_episode(self.raw("title_episode"))

    @cached_property
    def names(self) -> DataFrame:
        return clean.clean_name_basics(self.raw("name_basics"))

    @property
    def countries(self) -> DataFrame:
        return self.raw("country_codes")

    def cleaned(self, name: str) -> DataFrame:
        """The cleaned table of a raw table name."""
        table = getattr(self, CLEANED_ATTRIBUTES[name])
        if name == "title_akas" and "country" not in table.columns:
            return clean.add_country(table, self.countries)
        return table


# Raw table name -> Catalog attribute holding its cleaned form.
CLEANED_ATTRIBUTES: dict[str, str] = {
    "title_basics": "basics",
    "title_ratings": "ratings",
    "title_akas": "akas",
    "title_principals": "principals",
    "title_crew": "crew",
    "title_episode": "episodes",
    "name_basics": "names",
}
