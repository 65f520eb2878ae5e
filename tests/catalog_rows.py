"""Build small raw catalogs from Python rows for hand-computed test cases.

All ids, titles and names built here are made up for the tests.
"""

from __future__ import annotations

from screenlens.plans.catalog import Catalog
from screenlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES

N = "\\N"

DEFAULTS = {
    "title_basics": {
        "titleType": "movie", "primaryTitle": "A Title", "originalTitle": "A Title", "isAdult": 0,
        "startYear": N, "endYear": N, "runtimeMinutes": N, "genres": "Drama",
    },
    "title_ratings": {"averageRating": 5.0, "numVotes": 100},
    "title_akas": {
        "ordering": 1, "title": "Alias", "region": N, "language": N, "types": N, "attributes": N, "isOriginalTitle": 0,
    },
    "title_principals": {"ordering": 1, "category": "actor", "job": N, "characters": N},
    "title_crew": {"directors": N, "writers": N},
    "title_episode": {"seasonNumber": 1, "episodeNumber": 1},
    "name_basics": {
        "primaryName": "Some Name", "birthYear": N, "deathYear": N, "primaryProfession": "actor", "knownForTitles": N,
    },
    "country_codes": {},
}

COUNTRIES = [("DE", "Germany"), ("US", "United States"), ("FR", "France"), ("GB", "United Kingdom")]


def raw_table(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    full = []
    for r in rows:
        merged = {**DEFAULTS[name], **r}
        full.append(tuple(merged.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def make_catalog(spark, **tables: list[dict]) -> Catalog:
    raw = {}
    for name in RAW_TABLES:
        if name == "country_codes" and name not in tables:
            raw[name] = spark.createDataFrame(COUNTRIES, RAW_SCHEMAS[name])
        else:
            raw[name] = raw_table(spark, name, tables.get(name, []))
    return Catalog(spark, raw)


def tt(i: int) -> str:
    return f"tt{i:09d}"


def nm(i: int) -> str:
    return f"nm{i:09d}"
