"""Results that grow with arriving rows, and summaries that are merged."""

from __future__ import annotations

import random

import pytest

from catalog_rows import make_catalog, tt
from screenlens.plans import refresh


def test_ratings_arriving_in_parts_count_once(spark, tmp_path):
    titles = [{"tconst": tt(i), "genres": ["Drama", "Drama,Short", "Comedy"][i % 3]} for i in range(60)]
    ratings = [{"tconst": tt(i), "averageRating": None if i % 10 == 0 else i % 9 + 1.5, "numVotes": 5} for i in range(70)]
    cat = make_catalog(spark, title_basics=titles, title_ratings=ratings)
    rows, arrived = cat.ratings.orderBy("tconst").collect(), str(tmp_path / "arrived")
    parts = [rows[:25], rows[20:50], [], rows[40:] + rows[:3]]  # rows at the edges arrive twice
    for part in parts:
        spark.createDataFrame(part, cat.ratings.schema).coalesce(1).write.mode("append").parquet(arrived)
        stream = spark.readStream.schema(cat.ratings.schema).option("maxFilesPerTrigger", 1).parquet(arrived)
        found = refresh.refresh_genre_ratings(stream, cat.basics, str(tmp_path / "state")).collect()
    expected = {}
    for i in range(60):
        for genre in titles[i]["genres"].split(",") if i % 10 else ():
            expected.setdefault(genre, []).append(i % 9 + 1.5)
    assert {r.genre: (r.titles, r.avg_rating) for r in found} == {g: (len(v), pytest.approx(sum(v) / len(v))) for g, v in expected.items()}


def test_a_stored_table_follows_its_exports(spark, tmp_path):
    def export(*rows):
        return spark.createDataFrame(rows, "id string, part int, text string, size double")

    def apply(number, *rows):
        report = refresh.refresh_catalog({"t": export(*rows)}, str(tmp_path), number, {"t": ["id", "part"]}).collect()
        stored = refresh.StoredTable(spark, f"{tmp_path}/t", export().schema)
        assert sorted(map(tuple, stored.rows().collect()), key=str) == sorted(set(rows), key=str)
        return [tuple(r)[1:] for r in report], sorted(map(tuple, stored.changes().collect()), key=str)

    first = [("a", 1, "x", 1.0), ("a", 2, None, None), ("b", 1, "y", None), ("b", 1, "y", None), (None, 1, "", 0.0)]
    assert apply(1, *first)[0] == [(4, 0, 0, 0)]  # a repeat counts once
    second = [("a", 1, "x", 1.0), ("a", 2, None, 2.0), ("c", 1, "Y", None), (None, 1, None, 0.0)]
    changes = [
        ("added", "c", 1, "Y", None), ("changed", "a", 2, None, 2.0), ("changed", None, 1, None, 0.0), ("removed", "b", 1, "y", None),
    ]
    assert apply(2, *second) == ([(1, 1, 2, 1)], changes)
    assert apply(2, *second) == ([(1, 1, 2, 1)], changes)  # as after a run that was cut off
    assert apply(3, *second) == ([(0, 0, 0, 4)], [])
    assert apply(4)[0] == [(0, 4, 0, 0)]
    assert apply(5, second[0])[0] == [(1, 0, 0, 0)]  # what was removed before is new again


def test_a_refresh_shuffles_each_row_once(spark, tmp_path):
    export = spark.createDataFrame([("a", 1, "x"), (None, 1, "y")], "id string, part int, text string")
    table = refresh.StoredTable(spark, f"{tmp_path}/t", export.schema)
    table.apply(export, ["id", "part"], 1)
    compared = table.compared(export, ["id", "part"], 2)
    assert compared._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.kind for r in compared.collect()} == {"unchanged"}


def within(votes, share, value):
    """Whether ``value`` is among ``votes`` and stands at about ``share``, off by a hundredth of them at most."""
    below, upto = sum(v < value for v in votes), sum(v <= value for v in votes)
    return value in votes and below <= (share + 0.01) * len(votes) and upto >= (share - 0.01) * len(votes)
