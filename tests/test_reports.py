"""Hand-computed cases for rankings, batch reports and checks over several tables.

All titles, people and ratings are made up for the tests.
"""

from __future__ import annotations

import os
import pickle
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from catalog_rows import N, make_catalog, nm, tt
from compare import data_dir, duckdb_rows
from screenlens.functions.columns import rating_stddev
from screenlens.operators.binning import gaussian_density
from screenlens.plans import clean, jobs, network, people, references, regions, titles, wide
from screenlens.plans.catalog import Catalog
from screenlens.session import output_folder


def test_a_rating_without_votes_counts_where_only_the_rating_is_needed(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(i), "startYear": "2024", "genres": "Drama"} for i in (1, 2)],
        title_ratings=[
            {"tconst": tt(1), "averageRating": 8.0, "numVotes": None},
            {"tconst": tt(2), "averageRating": 6.0, "numVotes": 10},
        ],
        title_akas=[{"titleId": tt(i), "region": "US", "language": "en"} for i in (1, 2)],
    )
    languages = regions.language_rating_trends(cat.basics, cat.ratings, cat.akas, as_of_year=2025).collect()
    assert [r.Avg_Rating_All_Time for r in languages] == [7.0]
    assert regions.ranked_aliases_by_region(cat.akas, cat.ratings, cat.basics, as_of_year=2025).count() == 2
    assert [r.avg_rating for r in titles.top_genres_by_decade(cat.basics, cat.ratings).collect()] == [7.0]


def test_equal_mean_ratings_tie(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(i)} for i in range(4)],
        title_ratings=[{"tconst": tt(i), "averageRating": 8.3, "numVotes": 2000} for i in range(4)],
        title_crew=[{"tconst": tt(i), "directors": nm(1) if i < 3 else nm(2)} for i in range(4)],
        name_basics=[{"nconst": nm(1)}, {"nconst": nm(2)}],
    )
    best = people.top_directors(cat.basics, cat.ratings, cat.crew).collect()
    assert [r.director for r in best] == [nm(1), nm(2)]


def test_deviations_of_many_ratings_do_not_overflow(spark):
    many = spark.range(60_000_000).select((F.lit(9) + F.col("id") % 2).cast("decimal(3,1)").alias("r"))
    assert abs(many.agg(rating_stddev("r")).first()[0] - 0.5) < 1e-6
    assert gaussian_density(many, "r", 5).count() == 5


def test_wide_director_report_keeps_names_apart(spark):
    rows = [("J. Smith", "6.00"), ("J Smith", "7.00"), ("j smith", "8.00")]
    trends = spark.createDataFrame(
        [(name, 2000, "2000_4", cell) for name, cell in rows],
        "primaryName string, period_start int, period_label string, cell string",
    )
    report = people.director_rating_trends_report(trends)
    assert len({c.lower() for c in report.columns}) == 4
    assert sorted(report.first()) == ["2000_4", "6.00", "7.00", "8.00"]


def test_showcase_rewrites_half_written_folders_and_keeps_text(spark, caplog):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1), "startYear": "2015", "genres": "Comedy"}],
        title_ratings=[{"tconst": tt(1), "averageRating": 4.0, "numVotes": 900}],
        title_akas=[{"titleId": tt(1), "language": "en"}],
        title_principals=[{"tconst": tt(1), "nconst": nm(1)}],
        name_basics=[{"nconst": nm(1), "primaryName": "  Padded Name "}],
    )
    out = tempfile.mkdtemp(prefix="run-")
    broken = os.path.join(out, "top_comedy_movies")
    os.mkdir(broken)
    with open(os.path.join(broken, "part-00000.csv"), "w") as f:
        f.write("left,behind\n1,2\n")
    with caplog.at_level("INFO", logger="screenlens"):
        first = {r.result: r.rows for r in jobs.showcase_report(cat, out, as_of_year=2025).collect()}
    assert set(first) == set(jobs.SHOWCASE_FOLDERS) == set(os.listdir(out))
    assert first["top_comedy_movies"] == 1 and "top_comedy_movies: " in caplog.text
    flops = "".join(r.value for r in spark.read.text(os.path.join(out, "actors_in_low_rated_popular_films")).collect())
    assert "  Padded Name " in flops
    again = {r.result: r.rows for r in jobs.showcase_report(cat, out, as_of_year=2025).collect()}
    assert again == first


def test_broken_references_are_counted_and_set_aside(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1)}, {"tconst": tt(2), "genres": N}],
        title_crew=[
            {"tconst": tt(1), "directors": f"{nm(1)},{nm(9)}", "writers": nm(1)},
            {"tconst": tt(8), "directors": nm(9)},
            {"tconst": tt(2), "directors": nm(1)},
        ],
        name_basics=[{"nconst": nm(1), "knownForTitles": f"{tt(1)},{tt(2)}"}],
    )
    tables = {t: cat.raw(t) for t in ("title_basics", "name_basics", "title_ratings", "title_akas", "title_principals",
                                      "title_crew", "title_episode")}
    tables["title_awards"] = spark.createDataFrame([(tt(7), "Prize", 2000, 1)], "tconst string, award string, year int, won int")
    lost = references.lost_ids(tables)
    counts = {(r.table, r.column): tuple(r)[3:] for r in references.reference_check(tables, lost).collect()}
    assert counts["title_crew", "directors"] == (4, 2, 2)
    assert counts["title_crew", "tconst"] == (3, 1, 2)
    assert counts["name_basics", "knownForTitles"] == (2, 0, 1)
    assert counts["title_awards", "tconst"] == (1, 1, 1)
    assert counts["title_ratings", "tconst"] == (0, 0, 0)
    out = tempfile.mkdtemp(prefix="run-")
    references.quarantine(tables, lost, out)
    crew = {r.tconst: r.broken_columns for r in spark.read.parquet(os.path.join(out, "title_crew")).collect()}
    assert crew == {tt(1): ["directors"], tt(8): ["tconst", "directors"]}


def _distances(cast: list[tuple[str, str]]) -> dict[str, int | None]:
    """Breadth-first search in plain Python."""
    casts, films = {}, {}
    for film, person in cast:
        casts.setdefault(film, set()).add(person)
        films.setdefault(person, set()).add(film)
    start = min(films, key=lambda p: (-len(films[p]), p))
    found, queue = {start: 0}, [start]
    for person in queue:
        for other in {o for film in films[person] for o in casts[film]} - found.keys():
            found[other] = found[person] + 1
            queue.append(other)
    return {p: found.get(p) for p in films}


def test_collaboration_distance_matches_a_plain_search(spark):
    folder = data_dir("odd")
    _, cast = duckdb_rows(folder, clean.CLEANED_TABLES_SQL + """
        SELECT DISTINCT tconst, nconst FROM principals JOIN basics USING (tconst)
        WHERE titleType = 'movie' AND category IN ('actor', 'actress')""")
    assert {r.nconst: r.distance for r in network.collaboration_distance_job(spark, folder).collect()} == _distances(cast)


def test_collaboration_distance_along_a_chain(spark):
    links = 24
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(i)} for i in range(links + 1)],
        title_principals=[{"tconst": tt(i), "ordering": j, "nconst": nm(i + j)} for i in range(links) for j in (0, 1)]
        + [{"tconst": tt(links), "nconst": nm(999)}],
    )
    found = {r.nconst: r.distance for r in network.collaboration_distance(cat.basics, cat.principals, nm(0)).collect()}
    assert found == {nm(i): i for i in range(links + 1)} | {nm(999): None}
    nobody = network.collaboration_distance(cat.basics, cat.principals, nm(5000)).collect()
    assert {r.distance for r in nobody} == {None} and len(nobody) == links + 2


def test_wide_titles_list_people_once_in_order(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1)}, {"tconst": tt(2)}],
        title_akas=[{"titleId": tt(1), "ordering": i, "region": r} for i, r in enumerate(["US", "DE", "US", N])],
        title_principals=[{"tconst": tt(1), "ordering": i, "nconst": nm(p)} for i, p in enumerate([2, 1, 2, 7, 3])],
        title_episode=[{"tconst": tt(5), "parentTconst": tt(1)}],
        name_basics=[{"nconst": nm(i), "primaryName": name} for i, name in ((1, "Twin"), (2, " Ann "), (3, "Twin"))],
    )
    table = wide.write_wide_title_catalog(cat, tempfile.mkdtemp(prefix="run-") + "/wide")
    rows = {r.tconst: r for r in table.collect()}
    assert rows[tt(1)].cast == [" Ann ", "Twin", "Twin"] and rows[tt(1)].regions == ["DE", "US"]
    assert rows[tt(1)].episodes == 1
    assert (rows[tt(2)].directors, rows[tt(2)].cast, rows[tt(2)].regions, rows[tt(2)].episodes) == ([], [], [], 0)


def test_rating_effect_is_zero_for_equal_means_and_null_without_other_titles(spark):
    cat = make_catalog(
        spark,
        title_ratings=[{"tconst": tt(i), "averageRating": 8.3, "numVotes": 2_000_000 if i == 0 else None} for i in range(4)],
        title_akas=[{"titleId": tt(i), "region": "US"} for i in range(4)] + [{"titleId": tt(0), "ordering": 2, "region": "DE"}],
        title_principals=[{"tconst": tt(i), "nconst": nm(1)} for i in range(3)],
        name_basics=[{"nconst": nm(1)}],
    )
    rows = regions.actor_rating_effect_by_region(cat.akas, cat.ratings, cat.principals, cat.names).collect()
    assert {r.region: (r.titles, r.avg_without, r.rating_effect) for r in rows} == {"US": (3, 8.3, 0.0), "DE": (1, None, None)}


def test_reports_of_one_folder_keep_their_place(spark):
    assert output_folder(spark, "report", "/data/a") == output_folder(spark, "report", "/data/a/")
    assert output_folder(spark, "report", "/data/a") != output_folder(spark, "report", "/data/b")
    assert Catalog.from_parquet(spark, data_dir("odd")).cleaned("title_akas").columns[-1] == "country"


def _walked(credits, steps=300):
    """Share of steps at each person, by following the walk itself."""
    titles, people = defaultdict(set), defaultdict(set)
    for title, person in credits:
        titles[person].add(title)
        people[title].add(person)
    share = dict.fromkeys(titles, 1 / len(titles))
    for _ in range(steps):
        at = {t: sum(share[p] / len(titles[p]) for p in own) / len(own) for t, own in people.items()}
        share = {p: 0.15 / len(titles) + 0.85 * sum(at[t] for t in own) for p, own in titles.items()}
    return share


@pytest.mark.parametrize("part_size", [100_000, 7])
def test_person_influence_equals_the_walk(spark, part_size):
    rng = random.Random(8)
    credits = [(tt(i), nm(int(rng.paretovariate(0.6)) % 90)) for i in range(150) for _ in range(rng.randint(1, 6))]
    credits += [(tt(i), nm(0)) for i in range(0, 150, 2)]  # on half of all titles
    credits += [(tt(500 + i), nm(500 + i + k)) for i in range(30) for k in (0, 1)]  # a long chain on its own
    credits += [(tt(t), nm(p)) for t in (1, 2, 3) for p in (800, 801)] + [(tt(900), nm(900))]
    cat = make_catalog(spark, title_principals=[{"tconst": t, "nconst": p, "ordering": i} for i, (t, p) in enumerate(credits)])
    found = {r.nconst: r.weight for r in network.person_influence(cat.principals, part_size=part_size).collect()}
    assert found == pytest.approx(_walked(credits), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1) and min(found.values()) >= 0.15 / len(found)
    assert found[nm(800)] == found[nm(801)]


def test_a_busy_person_costs_one_number_per_part_of_titles(spark):
    credits = [(tt(i), person) for i in range(300) for person in (nm(0), nm(1 + i % 40))]
    _, people = network._credit_parts(spark.createDataFrame(credits, "tconst string, nconst string"), 3)
    held = [(i, titles, [k for _, place in places for k in place]) for ids, titles, places in people.collect() for i in pickle.loads(ids)[:1]]
    sent = {i: (titles[0], numbers.count(0)) for i, titles, numbers in held}
    assert sent[nm(0)] == (300, 3)
    people.unpersist()


def test_person_influence_of_nobody(spark):
    assert network.person_influence(make_catalog(spark).principals).collect() == []
