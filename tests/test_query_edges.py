"""Hand-computed cases for the analytical queries and profiles.

Every catalog here is built from a few made-up rows, chosen for the
boundaries each query must get right.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from catalog_rows import N, make_catalog, nm, tt
from screenlens.plans import people, profile, regions, series, titles


def _ratings(pairs):
    return [{"tconst": t, "averageRating": r, "numVotes": v} for t, r, v in pairs]


def test_top_genre_movies_year_and_vote_bounds(spark):
    basics = [
        {"tconst": tt(1), "startYear": "2010", "genres": "Comedy"},
        {"tconst": tt(2), "startYear": "2011", "genres": "Comedy"},
        {"tconst": tt(3), "startYear": "2011", "genres": "Comedy,Drama"},
        {"tconst": tt(4), "startYear": "2011", "genres": "comedy"},
    ]
    ratings = _ratings([(tt(1), 9.0, 900), (tt(2), 8.0, 500), (tt(3), 7.0, 501), (tt(4), 9.9, 9000)])
    akas = [{"titleId": t, "ordering": 1, "language": "en"} for t in (tt(1), tt(2), tt(3), tt(4))]
    cat = make_catalog(spark, title_basics=basics, title_ratings=ratings, title_akas=akas)
    rows = titles.top_genre_movies_per_year(cat.basics, cat.ratings, cat.akas).collect()
    assert [(r.tconst, str(r.startYear), r.genres, r.languages) for r in rows] == [
        (tt(3), "2011-01-01", "Comedy,Drama", "en")
    ]


def test_top_genre_movies_drops_winner_without_language(spark):
    basics = [{"tconst": tt(i), "startYear": "2015", "genres": "Comedy"} for i in range(1, 8)]
    ratings = _ratings([(tt(i), 10.0 - i / 10, 1000) for i in range(1, 8)])
    akas = [{"titleId": tt(1), "ordering": 1, "language": N}]
    akas += [{"titleId": tt(i), "ordering": 1, "language": "fr"} for i in range(2, 8)]
    akas += [{"titleId": tt(i), "ordering": 2, "language": "en"} for i in range(2, 8)]
    akas += [{"titleId": tt(7), "ordering": 3, "language": "de"}]
    cat = make_catalog(spark, title_basics=basics, title_ratings=ratings, title_akas=akas)
    rows = titles.top_genre_movies_per_year(cat.basics, cat.ratings, cat.akas).collect()
    assert sorted(r.tconst for r in rows) == [tt(2), tt(3), tt(4), tt(5)]
    assert {r.languages for r in rows} == {"en,fr"}


def test_director_trend_cells(spark):
    director = nm(1)
    basics, ratings, crew = [], [], []
    for i, (year, rating) in enumerate([(1990, 6.0), (1996, 6.5), (2007, 7.0), (None, 5.0)], start=1):
        basics.append({"tconst": tt(i), "startYear": str(year) if year else N})
        ratings.append({"tconst": tt(i), "averageRating": rating, "numVotes": 10})
        crew.append({"tconst": tt(i), "directors": director})
    cat = make_catalog(
        spark, title_basics=basics, title_ratings=ratings, title_crew=crew,
        name_basics=[{"nconst": director, "primaryName": "Dir. One"}],
    )
    trends = people.director_rating_trends(cat.crew, cat.basics, cat.ratings, cat.names)
    rows = [(r.period_label, r.cell, r.film_count) for r in trends.orderBy("period_start").collect()]
    assert rows == [("1990_94", "6.00", 4), ("1995_99", "0.5", 4), ("2000_4", "-", 4), ("2005_9", "7.00", 4)]
    wide = people.director_rating_trends_report(trends)
    assert wide.columns == ["year", "Dir One"]
    assert [tuple(r) for r in wide.collect()] == [("1990_94", "6.00"), ("1995_99", "0.5"), ("2000_4", "-"), ("2005_9", "7.00")]


def test_actor_region_appearances_multiply(spark):
    cat = make_catalog(
        spark,
        title_ratings=_ratings([(tt(1), 8.5, 2_000_000)]),
        title_akas=[
            {"titleId": tt(1), "ordering": 1, "region": "US"},
            {"titleId": tt(1), "ordering": 2, "region": "US"},
            {"titleId": tt(1), "ordering": 3, "region": N},
        ],
        title_principals=[
            {"tconst": tt(1), "ordering": 1, "nconst": nm(1)},
            {"tconst": tt(1), "ordering": 2, "nconst": nm(1)},
            {"tconst": tt(1), "ordering": 3, "nconst": nm(2), "category": "director"},
        ],
        name_basics=[{"nconst": nm(1), "primaryName": "Actor A"}, {"nconst": nm(2), "primaryName": "Dir B"}],
    )
    big = regions.blockbuster_actors_by_region(cat.akas, cat.ratings, cat.principals, cat.names).collect()
    assert [tuple(r) for r in big] == [("Actor A", "US", 4)]
    high = regions.high_rated_actors_by_region(cat.akas, cat.ratings, cat.principals, cat.names).collect()
    assert [tuple(r) for r in high] == [("Actor A", "US", 4)]


def test_language_trend(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1), "startYear": "2019"}, {"tconst": tt(2), "startYear": "2020"}],
        title_ratings=_ratings([(tt(1), 4.0, 10), (tt(2), 8.0, 10)]),
        title_akas=[{"titleId": tt(1), "language": "en"}, {"titleId": tt(2), "language": "en"}],
    )
    rows = regions.language_rating_trends(cat.basics, cat.ratings, cat.akas, as_of_year=2025).collect()
    assert [tuple(r) for r in rows] == [("en", 8.0, 6.0, 2.0)]


def test_popular_flops_order_of_filter_and_limit(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1)}, {"tconst": tt(2)}],
        title_ratings=_ratings([(tt(1), 9.0, 1000), (tt(2), 3.0, 900)]),
        title_principals=[
            {"tconst": tt(2), "ordering": 1, "nconst": nm(1)},
            {"tconst": tt(2), "ordering": 2, "nconst": nm(1)},
        ],
        name_basics=[{"nconst": nm(1), "primaryName": "Actor A"}],
    )
    assert people.actors_in_popular_flops(cat.ratings, cat.principals, cat.names, top_n=1).count() == 0
    rows = people.actors_in_most_voted_flops(cat.basics, cat.ratings, cat.principals, cat.names, top_n=1).collect()
    assert [tuple(r) for r in rows] == [(nm(1), "Actor A", 2)]


def test_multilingual_titles_count_unknown_once(spark):
    akas = [{"titleId": tt(1), "ordering": i + 1, "language": f"l{i}"} for i in range(10)]
    akas += [{"titleId": tt(1), "ordering": 11, "language": N}, {"titleId": tt(1), "ordering": 12, "language": None}]
    cat = make_catalog(
        spark, title_akas=akas, title_principals=[{"tconst": tt(1), "ordering": 1, "nconst": nm(1)}]
    )
    rows = people.actors_in_multilingual_titles(cat.akas, cat.principals, cat.names).collect()
    assert [tuple(r) for r in rows] == [(None, 1)]


def test_writer_streak(spark):
    years = [2000, 2001, 2001, 2002, 2004]
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(i), "startYear": str(y)} for i, y in enumerate(years)],
        title_crew=[{"tconst": tt(i), "writers": nm(1)} for i in range(len(years))],
        name_basics=[{"nconst": nm(1), "primaryName": "Writer"}],
    )
    rows = people.writer_year_streaks(cat.basics, cat.crew, cat.names).collect()
    assert [tuple(r) for r in rows] == [("Writer", 3)]


def test_prolific_actor_threshold(spark):
    credits = [{"tconst": tt(i), "ordering": 1, "nconst": nm(1)} for i in range(50)]
    credits += [{"tconst": tt(i), "ordering": 2, "nconst": nm(2)} for i in range(51)]
    credits += [{"tconst": tt(0), "ordering": 3, "nconst": nm(2)}]
    cat = make_catalog(spark, title_principals=credits)
    rows = people.prolific_actors(cat.principals).collect()
    assert [tuple(r) for r in rows] == [(nm(2), 51, 1)]


def test_ordered_cast_skips_unknown_people(spark):
    cat = make_catalog(
        spark,
        title_principals=[
            {"tconst": tt(1), "ordering": 10, "nconst": nm(10)},
            {"tconst": tt(1), "ordering": 2, "nconst": nm(2)},
            {"tconst": tt(1), "ordering": 1, "nconst": nm(1)},
            {"tconst": tt(2), "ordering": 1, "nconst": nm(2)},
        ],
        name_basics=[{"nconst": nm(1), "primaryName": "One"}, {"nconst": nm(10), "primaryName": "Ten"}],
    )
    rows = {r.tconst: r.cast_ordered for r in people.ordered_cast(cat.principals.repartition(3), cat.names).collect()}
    assert rows == {tt(1): ["One", "Ten"], tt(2): []}


def test_series_above_mean(spark):
    series_rows = [{"tconst": tt(i), "titleType": "tvSeries"} for i in (1, 2, 3)]
    episodes = []
    k = 100
    for parent, n in ((1, 2), (2, 4), (3, 6)):
        for _ in range(n):
            episodes.append({"tconst": tt(k), "parentTconst": tt(parent)})
            k += 1
    cat = make_catalog(
        spark, title_basics=series_rows, title_episode=episodes,
        title_ratings=_ratings([(tt(i), 8.0, 10) for i in (1, 2, 3)]),
    )
    rows = series.series_above_mean_length(cat.basics, cat.ratings, cat.episodes).collect()
    assert [(r.tconst, r.numEpisodes) for r in rows] == [(tt(3), 6)]


def test_collaborations_need_two_series(spark):
    basics = [{"tconst": tt(1), "titleType": "tvSeries"}, {"tconst": tt(2), "titleType": "tvSeries"}]
    episodes, crew, credits = [], [], []
    for e in range(10, 15):
        episodes.append({"tconst": tt(e), "parentTconst": tt(1)})
        crew.append({"tconst": tt(e), "directors": nm(1)})
        credits.append({"tconst": tt(e), "ordering": 1, "nconst": nm(2)})
    for e, parent in ((20, 1), (21, 2)):
        episodes.append({"tconst": tt(e), "parentTconst": tt(parent)})
        crew.append({"tconst": tt(e), "directors": nm(3)})
        credits.append({"tconst": tt(e), "ordering": 1, "nconst": nm(4)})
    names = [{"nconst": nm(i), "primaryName": f"P{i}"} for i in range(1, 5)]
    cat = make_catalog(
        spark, title_basics=basics, title_episode=episodes, title_crew=crew, title_principals=credits,
        name_basics=names,
    )
    rows = series.director_actor_collaborations(cat.episodes, cat.basics, cat.principals, cat.crew, cat.names).collect()
    assert [tuple(r) for r in rows] == [("P3", "P4", 2)]


def test_localization_counts_episode_aliases_only(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1), "titleType": "tvSeries"}, {"tconst": tt(2), "titleType": "tvSeries"}],
        title_episode=[{"tconst": tt(10), "parentTconst": tt(1)}, {"tconst": tt(20), "parentTconst": tt(2)}],
        title_akas=[
            {"titleId": tt(1), "ordering": 1, "region": "US"},
            {"titleId": tt(20), "ordering": 1, "region": "FR"},
            {"titleId": tt(20), "ordering": 2, "region": "DE"},
            {"titleId": tt(20), "ordering": 3, "region": N},
        ],
    )
    rows = series.most_localized_series(cat.basics, cat.episodes, cat.akas).collect()
    assert [(r.series_id, r.num_localizations) for r in rows] == [(tt(2), 2)]


def test_consistent_series_bounds(spark):
    eps = [{"tconst": tt(10 + i), "parentTconst": tt(1)} for i in range(3)]
    ratings = _ratings([(tt(10), 7.0, 30000), (tt(11), 8.0, 30000), (tt(12), 9.0, 40000)])
    cat = make_catalog(spark, title_basics=[{"tconst": tt(1), "titleType": "tvMiniSeries"}], title_episode=eps,
                       title_ratings=ratings)
    rows = series.consistent_series(cat.episodes, cat.ratings, cat.basics).collect()
    assert [(r.parentTconst, r.avg_rating, r.stddev_rating, r.episode_count, r.total_votes) for r in rows] == [
        (tt(1), 8.0, 1.0, 3, 100000)
    ]


def test_rating_drops_skip_thinly_voted_episodes(spark):
    eps = [
        {"tconst": tt(10), "parentTconst": tt(1), "seasonNumber": 1, "episodeNumber": 1},
        {"tconst": tt(11), "parentTconst": tt(1), "seasonNumber": 1, "episodeNumber": 2},
        {"tconst": tt(12), "parentTconst": tt(1), "seasonNumber": 2, "episodeNumber": 1},
        {"tconst": tt(20), "parentTconst": tt(2), "seasonNumber": 1, "episodeNumber": 1},
    ]
    ratings = _ratings([(tt(10), 9.0, 5000), (tt(11), 5.0, 999), (tt(12), 8.0, 5000), (tt(20), 1.0, 5000)])
    cat = make_catalog(spark, title_basics=[{"tconst": tt(1), "titleType": "tvSeries", "primaryTitle": "S"}],
                       title_episode=eps, title_ratings=ratings)
    rows = series.episode_rating_drops(cat.episodes, cat.ratings, cat.basics).collect()
    assert [(r.tconst, r.seriesTitle, float(r.previousRating), float(r.ratingDrop)) for r in rows] == [
        (tt(12), "S", 9.0, 1.0)
    ]


def test_declining_seasons_skip_gaps(spark):
    eps, ratings = [], []
    for i, (season, rating) in enumerate([(1, 8.0), (3, 7.0), (3, 9.0), (4, 7.9), (7, 7.0)]):
        eps.append({"tconst": tt(100 + i), "parentTconst": tt(1), "seasonNumber": season, "episodeNumber": i})
        ratings.append({"tconst": tt(100 + i), "averageRating": rating, "numVotes": 10})
    cat = make_catalog(spark, title_basics=[{"tconst": tt(1), "titleType": "tvSeries"}], title_episode=eps,
                       title_ratings=ratings)
    rows = series.declining_seasons(cat.episodes, cat.ratings, cat.basics).collect()
    assert [(r.parentTconst, r.seasons, r.declining) for r in rows] == [(tt(1), 4, 2)]


def test_recent_region_counts_unrated(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1), "startYear": "2024"}, {"tconst": tt(2), "startYear": "2030"}],
        title_ratings=_ratings([(tt(1), 8.0, 10)]),
        title_akas=[{"titleId": tt(1), "region": "US"}, {"titleId": tt(2), "region": "US"}],
    )
    rows = regions.recent_titles_by_region(cat.akas, cat.basics, cat.ratings, as_of_year=2025).collect()
    assert [tuple(r) for r in rows] == [("US", 2, 8.0)]


def test_ranks_and_quartiles_in_a_region(spark):
    scores = [9.0, 9.0, 8.0, 7.0, 6.0]
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(i), "startYear": "2024", "primaryTitle": f"T{i}"} for i in range(5)],
        title_ratings=_ratings([(tt(i), s, 10) for i, s in enumerate(scores)]),
        title_akas=[{"titleId": tt(i), "region": "US", "title": f"A{i}"} for i in range(5)],
    )
    ranks = regions.ranked_aliases_by_region(cat.akas, cat.ratings, cat.basics, as_of_year=2025)
    assert sorted((r.title, r.rank_by_rating) for r in ranks.collect()) == [
        ("A0", 1), ("A1", 1), ("A2", 3), ("A3", 4), ("A4", 5)
    ]
    quart = regions.rating_quartiles_by_region(cat.akas, cat.basics, cat.ratings)
    assert sorted((r.primaryTitle, r.rating_quartile) for r in quart.collect()) == [
        ("T0", 1), ("T1", 1), ("T2", 2), ("T3", 3), ("T4", 4)
    ]


def test_movie_per_decade_compares_numbers(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1), "startYear": "1994"}, {"tconst": tt(2), "startYear": "1991"}],
        title_ratings=_ratings([(tt(1), 10.0, 999), (tt(2), 9.9, 1_000_000)]),
    )
    best = titles.best_movie_per_decade(cat.basics, cat.ratings).collect()
    voted = titles.most_voted_movie_per_decade(cat.basics, cat.ratings).collect()
    assert [(r.decade, r.startYear, r.numVotes) for r in best] == [(1990, 1994, 999)]
    assert [(r.decade, r.startYear, r.numVotes) for r in voted] == [(1990, 1991, 1_000_000)]


def test_genre_matrix_keeps_earliest_decade(spark):
    cat = make_catalog(
        spark,
        title_basics=[
            {"tconst": tt(1), "startYear": "1895", "genres": " Drama"},
            {"tconst": tt(2), "startYear": "1899", "genres": "Drama"},
            {"tconst": tt(3), "startYear": "2021", "genres": "Drama"},
        ],
        title_ratings=_ratings([(tt(1), 7.2, 10), (tt(2), 7.3, 10), (tt(3), 10.0, 10)]),
    )
    rows = titles.genre_decade_matrix(cat.basics, cat.ratings).collect()
    assert len(rows) == 1 and rows[0]["genre"] == "Drama"
    assert rows[0]["1890"] == "7.25" and rows[0]["2020"] == "10.00" and rows[0]["1950"] == "-"


def test_best_director_per_genre_needs_enough_movies(spark):
    basics, ratings, crew = [], [], []
    for i in range(16):
        basics.append({"tconst": tt(i), "genres": "Drama,War"})
        ratings.append({"tconst": tt(i), "averageRating": 8.0, "numVotes": 10})
        crew.append({"tconst": tt(i), "directors": nm(1) if i < 15 else nm(2)})
    for i in range(16, 31):
        basics.append({"tconst": tt(i), "genres": "Drama"})
        ratings.append({"tconst": tt(i), "averageRating": 9.0, "numVotes": 10})
        crew.append({"tconst": tt(i), "directors": nm(3)})
    cat = make_catalog(
        spark, title_basics=basics, title_ratings=ratings, title_crew=crew,
        name_basics=[{"nconst": nm(1), "primaryName": "One"}],
    )
    rows = people.best_director_per_genre(cat.basics, cat.ratings, cat.crew, cat.names).collect()
    assert sorted((tuple(r) for r in rows), key=lambda t: t[1]) == [(None, "Drama", 9.0, 15), ("One", "War", 8.0, 15)]


def test_writers_and_action_actors(spark):
    basics = [{"tconst": tt(i), "genres": "Action"} for i in range(4)]
    ratings = _ratings([(tt(0), 4.9, 10001), (tt(1), 5.0, 20000), (tt(2), 8.1, 5000), (tt(3), 8.5, 4999)])
    crew = [{"tconst": tt(0), "writers": f"{nm(1)},{nm(1)}"}, {"tconst": tt(1), "writers": nm(2)}]
    credits = [{"tconst": tt(i), "ordering": 1, "nconst": nm(5)} for i in range(4)]
    credits += [{"tconst": tt(0), "ordering": 2, "nconst": nm(6), "category": "actress"}]
    cat = make_catalog(spark, title_basics=basics, title_ratings=ratings, title_crew=crew, title_principals=credits)
    writers = people.writers_of_popular_flops(cat.ratings, cat.basics, cat.crew, cat.names).collect()
    assert [tuple(r) for r in writers] == [(None, 2)]
    action = people.frequent_action_actors(cat.basics, cat.ratings, cat.principals, cat.names, min_movies=1).collect()
    assert [(r.nconst, r.movie_count) for r in action] == [(nm(5), 1)]


def test_actor_pairs_against_brute_force(spark):
    import itertools
    from collections import Counter

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from screenlens.plans.catalog import Catalog

    cat = Catalog.from_parquet(spark, folder)
    got = {(r.nconst_a, r.nconst_b): r.shared_movies for r in people.actor_pairs(cat.basics, cat.principals, 2).collect()}
    movies = {r.tconst for r in cat.basics.where(F.col("titleType") == "movie").select("tconst").collect()}
    casts: dict[str, set] = {}
    for r in cat.principals.where(F.col("category").isin("actor", "actress")).select("tconst", "nconst").collect():
        if r.tconst in movies:
            casts.setdefault(r.tconst, set()).add(r.nconst)
    counts = Counter()
    for members in casts.values():
        for a, b in itertools.combinations(sorted(members), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= 2}


def test_last_year_best_needs_active_director_and_writer(spark):
    basics = [
        {"tconst": tt(1), "startYear": "2024"},
        {"tconst": tt(2), "startYear": "2024"},
        {"tconst": tt(3), "startYear": "2021"},
        {"tconst": tt(4), "startYear": "2017"},
    ]
    crew = [
        {"tconst": tt(1), "directors": nm(1), "writers": nm(2)},
        {"tconst": tt(2), "directors": nm(3), "writers": nm(2)},
        {"tconst": tt(3), "directors": nm(1), "writers": nm(2)},
        {"tconst": tt(4), "directors": nm(3), "writers": nm(4)},
    ]
    ratings = _ratings([(tt(1), 7.0, 5000), (tt(2), 9.0, 5000)])
    cat = make_catalog(spark, title_basics=basics, title_crew=crew, title_ratings=ratings)
    rows = people.last_year_best_by_active_creators(cat.basics, cat.ratings, cat.crew, as_of_year=2025).collect()
    assert [(r.tconst, r.active_directors, r.active_writers) for r in rows] == [(tt(1), 1, 1)]


def test_profiles_small_cases(spark):
    crew = spark.createDataFrame(
        [(tt(1), ["a", "b"], ["b", "a"]), (tt(2), ["a"], ["a", "b"]), (tt(3), None, None)],
        "tconst string, directors array<string>, writers array<string>",
    )
    share = profile.equal_sets_share(crew).collect()[0]
    assert (share.equal_rows, share.total_rows) == (1, 3)
    eps = spark.createDataFrame([(v,) for v in (1, 2, 4, 7, 7, 20)], "seasonNumber int")
    gaps = profile.sequence_gaps(eps, ["seasonNumber"]).collect()
    assert sorted(r.value for r in gaps) == [4, 7, 20]
    runtimes = spark.createDataFrame([("short", v) for v in (1, 1, 5, 5)], "titleType string, runtimeMinutes int")
    ct = profile.central_tendency(runtimes).collect()[0]
    assert (ct["count"], ct["mean"], ct["median"], ct["mode"]) == (4, 3.0, 3.0, 1)


def test_histograms_and_bins(spark):
    ratings = spark.createDataFrame([(1.0, 0), (5.5, 50), (10.0, 51)], "averageRating double, numVotes int").select(
        F.col("averageRating").cast("decimal(3,1)").alias("averageRating"), "numVotes"
    )
    hist = {r.bin: r["count"] for r in profile.histogram(ratings, bins=30).collect()}
    assert len(hist) == 30 and hist[1] == 1 and hist[30] == 1 and hist[16] == 1 and sum(hist.values()) == 3
    const = spark.createDataFrame([(7.0,), (7.0,)], "averageRating double")
    one = profile.histogram(const, bins=30).collect()
    assert [(r.bin, r["count"]) for r in one] == [(1, 2)]
    bins = profile.labelled_vote_bins(ratings, {"z": (0, 50, 100)}).collect()
    assert sorted((r.lower, r.upper, r["count"]) for r in bins) == [(0, 50, 1), (50, 100, 1)]


def test_approx_distinct_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {(r.table, r.column): r.approx_distinct for r in profile.approx_distinct_counts_job(spark, folder).collect()}
    exact = {(r.table, r.column): r.distinct_values for r in profile.distinct_counts_job(spark, folder).collect()}
    for key, value in approx.items():
        assert abs(value - exact[key]) <= 0.05 * exact[key] + 1e-9, (key, value, exact[key])


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_quality_report_consistent_with_other_profiles(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    report = {r.table: r for r in profile.catalog_quality_report_job(spark, folder).collect()}
    dups = {r.table: r.duplicate_rows for r in profile.duplicate_rows_job(spark, folder).collect()}
    for table, row in report.items():
        assert row.duplicate_rows == dups[table]
        assert row.duplicate_keys <= row.duplicate_rows or table not in ("title_akas", "title_principals", "title_episode")


def test_quality_report_tells_similar_rows_apart(spark):
    rows = [
        ("a", 1, "x", None, 0.0), ("a", 1, "x", None, -0.0),  # equal numbers
        ("a", 1, None, "x", 0.0), ("a", 1, "", "x", 0.0), ("a", 1, "x", "", 0.0),
        ("b", 1, "xy", "z", float("nan")), ("b", 1, "x", "yz", float("nan")), ("b", 1, "x", "yz", float("nan")),
        (None, 1, None, None, None), (None, 1, None, None, None), (None, None, "\\N", "\\N", None), ("\\N", 2, "", "", 1.0),
    ]
    df = spark.createDataFrame(rows, "id string, part int, text string, more string, size double")
    report = profile.catalog_quality_report({"t": df, "none": df.where("false")}, {"t": ["id", "part"], "none": ["id"]})
    assert sorted(map(tuple, report.collect())) == [("none", 0, 5, 0, 0, 0), ("t", 12, 5, 17, 3, 3)]


def test_quality_report_shuffles_no_texts_beside_the_key(spark):
    df = spark.createDataFrame([("a", "long text", 1)], "id string, text string, size int")
    plan = profile.catalog_quality_report({"t": df}, {"t": ["id"]})._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and all("id#" in line and "text#" not in line for line in shuffles)


def test_grouping_by_id_keeps_namesakes_apart(spark):
    cat = make_catalog(
        spark,
        title_basics=[{"tconst": tt(1), "originalTitle": "Same"}, {"tconst": tt(2), "originalTitle": "Same"}],
        title_ratings=_ratings([(tt(1), 8.5, 2_000_000), (tt(2), 8.6, 2_000_000)]),
        title_akas=[{"titleId": tt(1), "region": "US"}, {"titleId": tt(2), "region": "US"}],
        title_principals=[{"tconst": tt(1), "ordering": 1, "nconst": nm(1)}, {"tconst": tt(2), "ordering": 1, "nconst": nm(2)}],
        name_basics=[{"nconst": nm(1), "primaryName": "Twin"}, {"nconst": nm(2), "primaryName": "Twin"}],
    )
    merged = regions.blockbuster_actors_by_region(cat.akas, cat.ratings, cat.principals, cat.names).collect()
    assert [tuple(r) for r in merged] == [("Twin", "US", 2)]
    apart = regions.blockbuster_actors_by_region(cat.akas, cat.ratings, cat.principals, cat.names, by_id=True).collect()
    assert sorted(tuple(r) for r in apart) == [(nm(1), "Twin", "US", 1), (nm(2), "Twin", "US", 1)]
    high = regions.high_rated_actors_by_region(cat.akas, cat.ratings, cat.principals, cat.names, by_id=True)
    assert high.columns == ["nconst", "actor_name", "region", "appearances"] and high.count() == 2
    assert [tuple(r) for r in regions.translations_by_region(cat.akas, cat.basics).collect()] == [("Same", "US", 2)]
    assert regions.translations_by_region(cat.akas, cat.basics, by_id=True).count() == 2


def test_value_counts_on_several_columns(spark):
    df = spark.createDataFrame(
        [("US", "en"), ("US", "en"), ("US", None), ("FR", "fr"), (None, None)], "country string, language string"
    )
    rows = {(r.country, r.language): r["count"] for r in profile.value_counts(df, ["country", "language"]).collect()}
    assert rows == {("US", "en"): 2, ("US", None): 1, ("FR", "fr"): 1, (None, None): 1}
    top = profile.value_counts(df, ["country", "language"], top_n=1).collect()
    assert [(r.country, r.language, r["count"]) for r in top] == [("US", "en", 2)]


def test_director_trends_by_id_keep_namesakes_apart(spark):
    basics = [{"tconst": tt(i), "startYear": "2001"} for i in range(3)]
    ratings = _ratings([(tt(0), 6.0, 10), (tt(1), 8.0, 10), (tt(2), 7.0, 10)])
    crew = [{"tconst": tt(0), "directors": nm(1)}, {"tconst": tt(1), "directors": nm(2)}, {"tconst": tt(2), "directors": nm(2)}]
    names = [{"nconst": nm(1), "primaryName": "Same"}, {"nconst": nm(2), "primaryName": "Same"}]
    cat = make_catalog(spark, title_basics=basics, title_ratings=ratings, title_crew=crew, name_basics=names)
    merged = people.director_rating_trends(cat.crew, cat.basics, cat.ratings, cat.names).collect()
    assert [(r.primaryName, r.film_count, r.cell) for r in merged] == [("Same", 3, "7.00")]
    apart = people.director_rating_trends(cat.crew, cat.basics, cat.ratings, cat.names, by_id=True).collect()
    assert sorted((r.nconst, r.film_count, r.cell) for r in apart) == [(nm(1), 1, "6.00"), (nm(2), 2, "7.50")]
