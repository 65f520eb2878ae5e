"""Plan checks: every query stays in the JVM and filters reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from catalog_rows import make_catalog, nm, tt
from compare import data_dir
from screenlens.plans import clean, people, profile, regions, series, titles

# Queries whose plans are built with checkpoints or writes when called.
EAGER = {"prolific_actors_job", "episode_rating_drops_job", "rating_quartiles_by_region_job", "actor_pairs_job",
         "director_rating_trends_job", "director_rating_trends_report_job"}

JOBS = sorted(
    (f"{m.__name__.rsplit('.', 1)[1]}.{name}", fn)
    for m in (clean, people, profile, regions, series, titles)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == m.__name__ and name not in EAGER
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_evaluation(spark, name, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, (name, marker)


def test_actor_filter_reaches_credit_scan(spark, full_metadata):
    plan = _plan(regions.high_rated_actors_by_region_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(category, [actor,actress])" in plan


def test_type_filter_reaches_title_scan(spark, full_metadata):
    plan = _plan(titles.longest_movies_job(spark, data_dir("sf0.001")))
    assert "EqualTo(titleType,movie)" in plan
    assert "ReadSchema: struct<tconst:string,titleType:string,primaryTitle:string,originalTitle:string,isAdult:int,runtimeMinutes:string,genres:string>" in plan


def test_credits_are_deduplicated_by_a_partial_hash_aggregate(spark, full_metadata):
    plan = _plan(clean.clean_title_principals_job(spark, data_dir("sf0.001")))
    # Copies collapse map-side and the shuffle hashes every grouped column, not the title alone.
    assert "REPARTITION_BY_COL" not in plan
    assert "hashpartitioning(tconst#" in plan and "ordering#" in plan


def test_aliases_are_shuffled_once_without_titles_and_countries(spark, full_metadata):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = _plan(regions.translations_by_region_job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(key, old)
    assert plan.count("hashpartitioning(titleId#") == 1
    assert "ReadSchema: struct<titleId:string,ordering:int,region:string,language:string,isOriginalTitle:int>" in plan
    assert "country" not in plan


def test_parts_of_aliases_are_never_put_together(spark):
    plan = _plan(regions.top_regions_by_rating_job(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in plan
    assert "REPARTITION_BY_COL" not in plan


def test_aliases_of_high_rated_titles_stay_in_their_parts(spark):
    plan = _plan(regions.high_rated_actors_by_region_job(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in plan


def test_rows_of_other_titles_are_left_out_before_counting_by_person(spark):
    plan = _plan(regions.blockbuster_actors_by_person_job(spark, data_dir("sf0.001")))
    assert plan.count("LeftSemi") == 2


@pytest.mark.parametrize("job", [regions.high_rated_actors_by_region_job, regions.blockbuster_actors_by_person_job])
def test_no_task_counts_appearances_in_one_go(spark, job):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = _plan(job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(key, old)
    # Steps between two shuffles share the memory of one task; the first aggregate below a join is shuffled before it.
    joined = plan[plan.index("partial_sum") :]
    assert joined.count("REPARTITION_BY_NUM") == 2
    # Rows of other titles leave before copies are looked for, without being sorted.
    for side in joined.split("REPARTITION_BY_NUM")[1:]:
        assert "LeftSemi" in side and "HashAggregate" not in side.split("LeftSemi")[0]
        assert "ShuffledHashJoin" in side.split("LeftSemi")[0]


def test_repeated_rows_count_once_in_appearances(spark):
    ratings = [{"tconst": tt(1), "averageRating": 8.5, "numVotes": 2_000_000}]
    alias = {"titleId": tt(1), "ordering": 1, "region": "US"}
    credit = {"tconst": tt(1), "ordering": 1, "nconst": nm(1)}
    cat = make_catalog(
        spark,
        title_ratings=ratings,
        title_akas=[alias, alias, alias | {"ordering": 2}],
        title_principals=[credit, credit, credit | {"ordering": 2}],
        name_basics=[{"nconst": nm(1), "primaryName": "Actor A"}],
    )
    tables = (cat.akas_rowwise, cat.ratings, cat.principals_rowwise, cat.names)
    for query in (regions.high_rated_actors_by_region, regions.blockbuster_actors_by_region):
        assert [tuple(r) for r in query(*tables, copies=True).collect()] == [("Actor A", "US", 4)]
    by_person = regions.blockbuster_actors_by_person(*tables, copies=True).collect()
    assert [tuple(r) for r in by_person] == [(nm(1), "Actor A", "US", 4, 4)]
