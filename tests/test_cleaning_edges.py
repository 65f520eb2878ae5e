"""Hand-computed cases for the cleaning transforms, readers and writers.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from catalog_rows import N, make_catalog, nm, tt
from screenlens.plans import clean
from screenlens.plans.jobs import clean_catalog_export, export_differences
from screenlens.sources.readers import read_tsv_typed
from screenlens.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from screenlens.sources.sinks import read_tsv_export, write_csv, write_tsv


def test_clean_basics_flags_titles_and_genres(spark):
    cat = make_catalog(
        spark,
        title_basics=[
            {"tconst": tt(1), "isAdult": 0, "startYear": "2001", "runtimeMinutes": "90"},
            {"tconst": tt(2), "isAdult": 1, "startYear": "abc", "runtimeMinutes": "Drama"},
            {"tconst": tt(3), "isAdult": 2019},
            {"tconst": tt(4), "isAdult": None},
            {"tconst": tt(5), "primaryTitle": "0"},
            {"tconst": tt(6), "originalTitle": "1"},
            {"tconst": tt(7), "primaryTitle": "01", "originalTitle": " 0"},
            {"tconst": tt(8), "genres": N},
            {"tconst": tt(9), "genres": None},
            {"tconst": tt(10), "startYear": "-5", "endYear": " 2001", "genres": "Comedy,Drama"},
        ],
    )
    rows = {r.tconst: r for r in cat.basics.collect()}
    assert sorted(rows) == [tt(1), tt(2), tt(7), tt(10)]
    assert rows[tt(1)].startYear == 2001 and rows[tt(1)].runtimeMinutes == 90
    assert rows[tt(2)].startYear is None and rows[tt(2)].runtimeMinutes is None
    assert rows[tt(7)].primaryTitle == "01" and rows[tt(7)].originalTitle == " 0"
    assert rows[tt(10)].startYear is None and rows[tt(10)].endYear is None
    assert rows[tt(10)].genres == ["Comedy", "Drama"]


def test_clean_akas_regions_and_flags(spark):
    cat = make_catalog(
        spark,
        title_akas=[
            {"titleId": tt(1), "ordering": 1, "region": "DE", "language": "de"},
            {"titleId": tt(1), "ordering": 2, "region": "XWW", "language": N},
            {"titleId": tt(1), "ordering": 3, "region": N, "language": None},
            {"titleId": tt(1), "ordering": 4, "region": "de", "isOriginalTitle": None},
            {"titleId": tt(1), "ordering": 1, "region": "DE", "language": "de"},
        ],
    )
    rows = sorted((r.ordering, r.region, r.language, r.country) for r in cat.cleaned("title_akas").collect())
    assert rows == [(1, "DE", "de", "Germany"), (2, "XWW", "Unknown", "XWW"), (3, "Unknown", "Unknown", "Unknown")]


def test_clean_akas_fails_on_null_title_naming_the_column(spark):
    cat = make_catalog(spark, title_akas=[{"titleId": tt(1), "ordering": 1, "title": None}])
    with pytest.raises(PySparkException, match="title"):
        cat.akas.collect()


def test_clean_episode_bounds(spark):
    cat = make_catalog(
        spark,
        title_episode=[
            {"tconst": tt(1), "parentTconst": tt(100), "seasonNumber": 259, "episodeNumber": 1},
            {"tconst": tt(2), "parentTconst": tt(100), "seasonNumber": 260, "episodeNumber": 1},
            {"tconst": tt(3), "parentTconst": tt(100), "seasonNumber": 1, "episodeNumber": 15762},
            {"tconst": tt(4), "parentTconst": tt(100), "seasonNumber": 1, "episodeNumber": 15763},
            {"tconst": tt(5), "parentTconst": N, "seasonNumber": 1, "episodeNumber": 1},
            {"tconst": tt(6), "parentTconst": tt(100), "seasonNumber": None, "episodeNumber": None},
            {"tconst": tt(1), "parentTconst": tt(100), "seasonNumber": 259, "episodeNumber": 1},
        ],
    )
    assert sorted(r.tconst for r in cat.episodes.collect()) == [tt(1), tt(3)]


def test_clean_names_and_crew(spark):
    cat = make_catalog(
        spark,
        name_basics=[
            {"nconst": nm(1), "primaryName": None},
            {"nconst": nm(2), "primaryName": N},
            {"nconst": nm(3), "primaryProfession": N, "knownForTitles": N},
            {"nconst": nm(4), "primaryProfession": N, "knownForTitles": f"{tt(1)},{tt(2)}"},
            {"nconst": nm(5), "primaryName": "  Spaced Ünïcode ", "primaryProfession": "actor,writer"},
        ],
        title_crew=[
            {"tconst": tt(1), "directors": N, "writers": None},
            {"tconst": tt(2), "directors": f"{nm(1)},{nm(1)}", "writers": N},
        ],
    )
    names = {r.nconst: r for r in cat.names.collect()}
    assert sorted(names) == [nm(4), nm(5)]
    assert names[nm(4)].primaryProfession == ["unknown"]
    assert names[nm(4)].knownForTitles == [tt(1), tt(2)]
    assert names[nm(5)].primaryName == "  Spaced Ünïcode "
    assert names[nm(5)].knownForTitles == ["unknown"]
    crew = cat.crew.collect()
    assert [(r.tconst, r.directors, r.writers) for r in crew] == [(tt(2), [nm(1), nm(1)], None)]


def test_filter_by_values_and_runtime_limits(spark):
    cat = make_catalog(
        spark,
        title_basics=[
            {"tconst": tt(1), "titleType": "short", "runtimeMinutes": "30"},
            {"tconst": tt(2), "titleType": "short", "runtimeMinutes": "31"},
            {"tconst": tt(3), "titleType": "tvPilot", "runtimeMinutes": "10"},
            {"tconst": tt(4), "titleType": "movie", "runtimeMinutes": N},
            {"tconst": tt(5), "titleType": "movie", "runtimeMinutes": "180"},
        ],
    )
    kept = sorted(r.tconst for r in clean.filter_by_group_limit(cat.basics).collect())
    assert kept == [tt(1), tt(5)]
    allow = sorted(r.tconst for r in clean.filter_by_values(cat.basics, "titleType", ["short"]).collect())
    deny = sorted(r.tconst for r in clean.filter_by_values(cat.basics, "titleType", ["short"], invert=True).collect())
    assert allow == [tt(1), tt(2)] and deny == [tt(3), tt(4), tt(5)]


def test_normalize_missing_only_replaces_whole_cells(spark):
    cat = make_catalog(
        spark,
        title_akas=[
            {"titleId": tt(1), "title": "a\\Nb", "region": N, "language": "en"},
            {"titleId": tt(1), "title": "x", "region": "US", "language": N},
        ],
    )
    rows = sorted(clean.normalize_missing(cat.raw("title_akas")).collect())
    assert [(r.title, r.region, r.language, r.types) for r in rows] == [
        ("a\\Nb", "Unknown", "en", None),
        ("x", "US", "Unknown", None),
    ]


def test_tsv_reader_keeps_columns_aligned(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "title_basics.tsv")
    # A made-up export: an unclosed quote, junk in an int column, non-ASCII text.
    lines = [
        "\t".join(f.name for f in RAW_SCHEMAS["title_basics"].fields),
        "\t".join([tt(1), "movie", '"Open quote', "Ελληνικά 中文", "x", "2001", N, "90", "Drama"]),
        "\t".join([tt(2), "movie", "Plain", "Plain", N, "2002", N, N, "Comedy"]),
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_tsv_typed(spark, path, RAW_SCHEMAS["title_basics"]).orderBy("tconst").collect()
    assert rows[0].primaryTitle == '"Open quote' and rows[0].originalTitle == "Ελληνικά 中文"
    assert rows[0].isAdult is None and rows[0].startYear == "2001" and rows[0].genres == "Drama"
    assert rows[1].isAdult is None and rows[1].runtimeMinutes == N


def test_tsv_round_trip_of_lists_quotes_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame(
        [(tt(1), [nm(1), nm(2)], None), (tt(2), None, [nm(3)]), (tt(3), [""], ['"q"'])],
        CLEAN_SCHEMAS["title_crew"],
    )
    write_tsv(df, os.path.join(folder, "crew"))
    back = read_tsv_export(spark, os.path.join(folder, "crew"), CLEAN_SCHEMAS["title_crew"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_sink_joins_lists(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(tt(1), ["a", "b"])], "tconst string, genres array<string>")
    write_csv(df, os.path.join(folder, "out"))
    back = spark.read.option("header", "true").csv(os.path.join(folder, "out")).collect()
    assert [(r.tconst, r.genres) for r in back] == [(tt(1), "a,b")]


def test_catalog_export_reads_back_exactly(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from screenlens.plans.catalog import Catalog

    cat = Catalog.from_parquet(spark, odd)
    out = tempfile.mkdtemp(prefix="run-")
    counts = {r.table: (r.raw_rows, r.clean_rows) for r in clean_catalog_export(cat, out).collect()}
    assert counts["title_akas"][0] > counts["title_akas"][1]
    diffs = export_differences(cat, out).collect()
    assert all(r.only_cleaned == 0 and r.only_exported == 0 for r in diffs)
    again = {r.table: r.clean_rows for r in clean_catalog_export(cat, out).collect()}
    assert again == {t: c for t, (_, c) in counts.items()}
    assert spark.read.option("sep", "\t").option("header", "true").csv(os.path.join(out, "title_crew")).count() == counts[
        "title_crew"
    ][1]
    assert cat.basics.where(F.col("tconst").isNull()).count() == 0


def test_tsv_export_folder_gives_same_cleaned_catalog(spark):
    from screenlens.plans.catalog import Catalog
    from screenlens.sources.readers import read_tsv_inferred, read_tsv_strings
    from screenlens.sources.schemas import EXPORT_TABLES

    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    parquet = Catalog.from_parquet(spark, source)
    folder = tempfile.mkdtemp(prefix="run-")
    for name in EXPORT_TABLES:
        write_tsv(parquet.raw(name), os.path.join(folder, f"{name}.tsv"))
    tsv = Catalog.from_tsv(spark, folder, countries=parquet.countries)
    for name in EXPORT_TABLES:
        a = parquet.cleaned(name)
        b = tsv.cleaned(name).select(a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        assert a.count() == b.count(), name
    strings = read_tsv_strings(spark, os.path.join(folder, "title_ratings.tsv"))
    assert {f.dataType.simpleString() for f in strings.schema.fields} == {"string"}
    inferred = read_tsv_inferred(spark, os.path.join(folder, "title_ratings.tsv"))
    assert dict(inferred.dtypes)["numVotes"] in ("int", "string")


def test_command_line_export(spark, capsys):
    from screenlens.plans.jobs import main

    out = tempfile.mkdtemp(prefix="run-")
    main(["export", "--raw", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--out", out, "--single-file"])
    printed = capsys.readouterr().out
    assert "title_basics" in printed and "clean_rows" in printed
    parts = [f for f in os.listdir(os.path.join(out, "title_crew")) if f.startswith("part-")]
    assert len(parts) == 1


def test_only_a_damaged_export_is_compared_row_by_row(spark, monkeypatch):
    from screenlens.plans import jobs

    compared = []
    monkeypatch.setattr(jobs, "export_differences", lambda *a: compared.append(a) or export_differences(*a))
    cat = make_catalog(spark, title_crew=[{"tconst": tt(i), "directors": "nm1,nm2", "writers": "nm3"} for i in (1, 2)])
    clean_catalog_export(cat, tempfile.mkdtemp(prefix="run-"))
    assert not compared
    # Made up for the test: a writer that moves one person from a list to the next.
    moved = F.when(F.col("tconst") == tt(2), F.array(F.lit("nm1"))).otherwise(F.col("directors"))
    more = F.when(F.col("tconst") == tt(2), F.array(F.lit("nm2"), F.lit("nm3"))).otherwise(F.col("writers"))
    damage = lambda df: df.withColumns({"directors": moved, "writers": more}) if "writers" in df.columns else df
    monkeypatch.setattr(jobs, "write_tsv", lambda df, path, single_file: write_tsv(damage(df), path, single_file))
    with pytest.raises(RuntimeError, match="title_crew"):
        clean_catalog_export(cat, tempfile.mkdtemp(prefix="run-"))
    assert len(compared) == 1


def test_row_counts_of_an_export_do_not_read_it_again(spark):
    alias = {"titleId": tt(1), "ordering": 1, "isOriginalTitle": 0}
    cat = make_catalog(
        spark,
        title_akas=[alias, alias, alias | {"ordering": 2, "isOriginalTitle": None}],
        title_crew=[{"tconst": tt(1), "directors": "nm1", "writers": N}, {"tconst": tt(2), "directors": N, "writers": N}],
    )
    report = clean_catalog_export(cat, tempfile.mkdtemp(prefix="run-"))
    assert "FileScan text" not in report._jdf.queryExecution().executedPlan().toString()
    counts = {r.table: (r.raw_rows, r.clean_rows) for r in report.collect()}
    assert counts["title_akas"] == (3, 1) and counts["title_crew"] == (2, 1) and counts["title_episode"] == (0, 0)
