"""Declared schemas of the raw catalog tables and of their cleaned forms.

Every raw column is nullable: the export marks missing text with the two
characters ``\\N`` and a reader turns unparsable numbers into NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The two-character marker the export writes for a missing value.
MISSING = "\\N"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D = StringType(), IntegerType(), DoubleType()
TEXT_LIST = ArrayType(StringType(), True)
RATING = DecimalType(3, 1)

RAW_SCHEMAS: dict[str, StructType] = {
    "title_basics": _schema(
        ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
        ("isAdult", I), ("startYear", S), ("endYear", S), ("runtimeMinutes", S), ("genres", S),
    ),
    "title_ratings": _schema(("tconst", S), ("averageRating", D), ("numVotes", I)),
    "title_akas": _schema(
        ("titleId", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
        ("types", S), ("attributes", S), ("isOriginalTitle", I),
    ),
    "title_principals": _schema(
        ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S), ("characters", S),
    ),
    "title_crew": _schema(("tconst", S), ("directors", S), ("writers", S)),
    "title_episode": _schema(
        ("tconst", S), ("parentTconst", S), ("seasonNumber", I), ("episodeNumber", I),
    ),
    "name_basics": _schema(
        ("nconst", S), ("primaryName", S), ("birthYear", S), ("deathYear", S),
        ("primaryProfession", S), ("knownForTitles", S),
    ),
    "country_codes": _schema(("region_code", S), ("country_name", S)),
}

# The seven tables of the export, then the region lookup.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
EXPORT_TABLES: tuple[str, ...] = RAW_TABLES[:7]

# Columns that hold ids of other tables' rows: (table, column, table referred to).
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("title_ratings", "tconst", "title_basics"),
    ("title_akas", "titleId", "title_basics"),
    ("title_principals", "tconst", "title_basics"),
    ("title_crew", "tconst", "title_basics"),
    ("title_episode", "tconst", "title_basics"),
    ("title_episode", "parentTconst", "title_basics"),
    ("title_awards", "tconst", "title_basics"),
    ("name_basics", "knownForTitles", "title_basics"),
    ("title_principals", "nconst", "name_basics"),
    ("title_crew", "directors", "name_basics"),
    ("title_crew", "writers", "name_basics"),
)
# The columns among them that hold comma-joined lists of ids.
ID_LISTS = frozenset(["knownForTitles", "directors", "writers"])

# Columns that identify a row of each raw table.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "title_akas": ("titleId", "ordering"),
    "title_principals": ("tconst", "ordering"),
    "title_crew": ("tconst",),
    "title_episode": ("tconst",),
    "name_basics": ("nconst",),
    "country_codes": ("region_code",),
    "title_awards": ("tconst", "award", "year"),
}

CLEAN_SCHEMAS: dict[str, StructType] = {
    "title_basics": _schema(
        ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
        ("isAdult", I), ("startYear", I), ("endYear", I), ("runtimeMinutes", I), ("genres", TEXT_LIST),
    ),
    "title_ratings": _schema(("tconst", S), ("averageRating", RATING), ("numVotes", I)),
    "title_akas": _schema(
        ("titleId", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
        ("isOriginalTitle", I), ("country", S),
    ),
    "title_principals": _schema(
        ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("characters", S),
    ),
    "title_crew": _schema(("tconst", S), ("directors", TEXT_LIST), ("writers", TEXT_LIST)),
    "title_episode": _schema(
        ("tconst", S), ("parentTconst", S), ("seasonNumber", I), ("episodeNumber", I),
    ),
    "name_basics": _schema(
        ("nconst", S), ("primaryName", S), ("primaryProfession", TEXT_LIST), ("knownForTitles", TEXT_LIST),
    ),
}
