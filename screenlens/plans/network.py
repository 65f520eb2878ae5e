"""Questions about who worked with whom."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.functions.columns import is_actor
from screenlens.operators.lineage import cut_lineage
from screenlens.operators.ranking import top_k
from screenlens.plans.catalog import Catalog
from screenlens.plans.clean import CLEANED_TABLES_SQL


def collaboration_distance(basics: DataFrame, principals: DataFrame, start: str | None = None) -> DataFrame:
    """How many shared movies separate every movie actor from ``start``.

    ``start`` is a person id, by default the actor with the most movies (the
    smallest id of equals).  Actors that no chain of shared movies reaches get
    NULL, as does everyone when ``start`` is no movie actor.

    The search goes outward one distance at a time, from the actors found last
    to their movies and on to these movies' actors, so pairs of actors are never
    listed.  Neighbours of the actors at one distance are at most one step
    nearer or farther, so the last two distances suffice to tell who is new.
    Each distance is one set of Spark jobs; there is no limit on their number.
    """
    movies = basics.where(F.col("titleType") == "movie").select("tconst")
    cast = cut_lineage(
        principals.where(is_actor("category") & F.col("nconst").isNotNull())
        .join(movies, "tconst", "left_semi")
        .select("tconst", "nconst")
        .distinct()
    )
    counts = cast.groupBy("nconst").agg(F.count(F.lit(1)).alias("_movies"))
    first = top_k(counts, 1, [F.col("_movies").desc(), F.col("nconst").asc()]) if start is None else counts.where(
        F.col("nconst") == start
    )
    actors = counts.select("nconst")
    before, last = None, cut_lineage(first.select("nconst"))
    found = last.withColumn("distance", F.lit(0))
    distance = 0
    while not last.isEmpty():
        distance += 1
        shared = cast.join(last, "nconst", "left_semi").select("tconst").distinct()
        near = cast.join(shared, "tconst", "left_semi").select("nconst").distinct().join(last, "nconst", "left_anti")
        if before is not None:
            near = near.join(before, "nconst", "left_anti")
        before, last = last, cut_lineage(near)
        found = found.unionByName(last.withColumn("distance", F.lit(distance)))
        if distance % 20 == 0:  # keep the plan short on long chains
            found = cut_lineage(found.repartition("nconst"))
    return actors.join(found, "nconst", "left")


def collaboration_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return collaboration_distance(cat.basics, cat.principals_rowwise)


def people_on_overlapping_series(
    basics: DataFrame, episodes: DataFrame, principals: DataFrame, names: DataFrame
) -> DataFrame:
    """People on two or more series that ran in one same year, with the most at once.

    A series runs from its start year to its end year, both included, or for
    ever.  Each one adds a person's start and takes it back after the end; these
    changes are summed per person and year before anything is put in order, so
    nobody has more rows there than years, however busy.
    """
    own = (F.col("titleType") == "tvSeries") & F.col("startYear").isNotNull()
    series = basics.where(own & (F.col("endYear").isNull() | (F.col("endYear") >= F.col("startYear"))))
    series = series.select(F.col("tconst").alias("series"), "startYear", "endYear")
    parts = episodes.select("tconst", F.col("parentTconst").alias("series")).union(series.select("series", "series"))
    credits = principals.select("tconst", "nconst").join(parts, "tconst").select("nconst", "series").distinct()
    runs = credits.join(series, "series")
    changes = F.array(
        F.struct(F.col("startYear").alias("year"), F.lit(1).alias("change")),
        F.struct((F.col("endYear") + 1).alias("year"), F.lit(-1).alias("change")),
    )
    yearly = runs.select("nconst", F.inline(changes)).where("year is not null")
    yearly = yearly.groupBy("nconst", "year").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"))
    running = F.sum("change").over(Window.partitionBy("nconst").orderBy("year"))
    most = (
        yearly.withColumn("running", running)
        .groupBy("nconst")
        .agg(F.sum("started").alias("series"), F.min(F.struct((-F.col("running")).alias("less"), "year")).alias("first"))
        .select("nconst", "series", (-F.col("first.less")).alias("most_at_once"), F.col("first.year").alias("first_year"))
        .where("most_at_once >= 2")
    )
    found = most.join(names.select("nconst", "primaryName"), "nconst", "left")
    return found.select("nconst", "primaryName", "series", "most_at_once", "first_year")


def _needed(size: Column, other: Column, similarity: float) -> Column:
    """How many people two casts of these sizes share at least if they are similar."""
    return F.ceil((size + other) * F.lit(similarity / (1 + similarity)) - F.lit(1e-9))


def similar_casts(
    basics: DataFrame, principals: DataFrame, min_cast: int = 2, min_similarity: float = 0.5
) -> DataFrame:
    """All pairs of movies whose casts share at least ``min_similarity`` of the people in either.

    People are put in order from rare to busy.  If two casts of given sizes must
    share ``n`` people, one of these is among the first ``size - n + 1`` of each
    cast, so only such people are joined, together with both sizes.  No pair is
    missed, and an actor with a tenth of all credits, last in every cast, brings
    no pairs together.  ``min_cast`` must be 2 or more.
    """
    movies = basics.where(F.col("titleType") == "movie").select("tconst")
    cast = principals.where(is_actor("category")).join(movies, "tconst", "left_semi").select("tconst", "nconst").distinct()
    cast = cut_lineage(cast)
    busy = cast.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"))
    people = cast.join(busy, "nconst").groupBy("tconst").agg(F.sort_array(F.collect_list(F.struct("titles", "nconst"))).alias("people"))
    people = people.where(F.size("people") >= min_cast).select("tconst", F.col("people.nconst").alias("people"))
    people = cut_lineage(people.withColumn("size", F.size("people")))

    sizes = F.sequence(
        F.greatest(F.lit(min_cast), F.ceil(F.col("size") * min_similarity - F.lit(1e-9)).cast("int")),
        F.floor(F.col("size") / min_similarity + F.lit(1e-9)).cast("int"),
    )
    first = F.slice("people", F.lit(1), (F.col("size") - _needed(F.col("size"), F.col("other"), min_similarity) + 1).cast("int"))
    keys = people.withColumn("other", F.explode(sizes)).select("tconst", "size", "other", F.explode(first).alias("nconst"))
    met = keys.alias("a").join(
        keys.alias("b"),
        (F.col("a.nconst") == F.col("b.nconst"))
        & (F.col("a.size") == F.col("b.other"))
        & (F.col("a.other") == F.col("b.size"))
        & (F.col("a.tconst") < F.col("b.tconst")),
    )
    pairs = met.select(F.col("a.tconst").alias("tconst_a"), F.col("b.tconst").alias("tconst_b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(people.select(F.col("tconst").alias(f"tconst_{side}"), F.col("people").alias(side)), f"tconst_{side}")
    shared = F.size(F.array_intersect("a", "b")).cast("long")
    found = pairs.select("tconst_a", "tconst_b", shared.alias("shared_actors"), (F.size("a") + F.size("b")).alias("_both"))
    similarity = F.col("shared_actors") / (F.col("_both") - F.col("shared_actors"))
    return found.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity).drop("_both")


def _credit_parts(credits: DataFrame, parts: int) -> tuple[RDD, RDD]:
    """The credits as arrays, one element per partition: those of a part of the titles, and the people they name.

    A part of titles holds each credit's title and person as numbers, and where
    the people of each part begin among these.  A part of people holds their ids,
    each one's number of titles, and which of them every part of titles names.
    """

    def numbered(key: tuple, rows: pa.Table) -> pa.Table:
        title, person = (rows[key].combine_chunks().dictionary_encode() for key in ("tconst", "nconst"))
        parted = rows["person_part"].to_numpy()[np.unique(person.indices, return_index=True)[1]]
        by_id = pc.sort_indices(person.dictionary).to_numpy()
        order = by_id[np.argsort(parted[by_id], kind="stable")]  # people by part, then id
        titles = ranked(pc.sort_indices(title.dictionary).to_numpy())[title.indices.to_numpy()]
        people = ranked(order)[person.indices.to_numpy()]
        rows = np.lexsort((people, titles))  # so that sums don't depend on the order of rows
        starts = np.searchsorted(parted[order], np.arange(1, parts))
        cells = [a.astype("i4").tobytes() for a in (titles[rows], people[rows], starts)]
        ids = pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), person.dictionary.take(pa.array(order)))
        return pa.table([pa.array([key[0].as_py()], pa.int32()), *([c] for c in cells), ids], names=names)

    def ranked(order: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(order), "i4")
        ranks[order] = np.arange(len(order))
        return ranks

    def named(row: Row) -> Iterator[tuple]:
        starts = np.frombuffer(row.starts, "i4")
        titles = np.bincount(np.frombuffer(row.people, "i4"), minlength=len(row.ids))
        ends = [*starts.tolist(), len(row.ids)]
        for part, (start, end) in enumerate(zip([0, *ends], ends)):
            if start < end:
                yield part, (row.part, row.ids[start:end], titles[start:end])

    def gathered(rows: Iterator[tuple]) -> Iterator[tuple]:
        met = sorted((row for _, row in rows), key=lambda row: row[0])
        ids = sorted({i for _, own, _ in met for i in own})
        number = {i: n for n, i in enumerate(ids)}
        total, places = np.zeros(len(ids)), []
        for part, own, titles in met:
            places.append((part, np.fromiter((number[i] for i in own), "i4", len(own))))
            total[places[-1][1]] += titles
        yield pickle.dumps(ids), total, places  # as one value, which is quick to pass on in each step

    def arrays(row: Row) -> tuple:
        return row.part, tuple(np.frombuffer(cell, "i4") for cell in (row.titles, row.people, row.starts))

    names = ["part", "titles", "people", "starts", "ids"]
    part = [F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(name) for key, name in (("tconst", "part"), ("nconst", "person_part"))]
    schema = "part int, titles binary, people binary, starts binary, ids array<string>"
    rows = cut_lineage(credits.select("*", *part).groupBy("part").applyInArrow(numbered, schema))
    titles = rows.drop("ids").rdd.map(arrays).partitionBy(parts, int).mapPartitions(lambda own: [[row for _, row in own]])
    people = rows.rdd.flatMap(named).partitionBy(parts, int).mapPartitions(gathered)
    return titles.persist(StorageLevel.MEMORY_AND_DISK), people.persist(StorageLevel.MEMORY_AND_DISK)


def person_influence(
    principals: DataFrame, stay: float = 0.85, tolerance: float = 5e-4, part_size: int = 500_000
) -> DataFrame:
    """How central each person is in the network of people who worked on the same titles.

    A walker goes from a person to one of their titles and on to one of its
    people, each equally likely, or with probability ``1 - stay`` to anybody.
    A person's weight is the share of steps spent there.  Weights sum to 1.

    What is solved for is the weight per title: a fixed part plus ``stay`` times
    its mean over the people of each title, then over the titles of each person.
    So pairs of people are never listed.  Steps are sized by Chebyshev's rule for
    equations whose eigenvalues lie between ``1 - stay`` and 1, which takes about
    a fifth of the steps of the walk itself.  As a mean can't widen differences,
    what is left over in the equations bounds the error; the search ends when
    that bound is within ``tolerance`` of every weight.

    Titles and people are dealt out in parts of about ``part_size`` credits, which
    stay in place.  Only the change of each person's value goes to the parts with
    their titles, and its mean back, so a busy person costs one number per part.
    """
    spark = principals.sparkSession
    credits = principals.where("tconst is not null and nconst is not null").select("tconst", "nconst").distinct()
    credits = cut_lineage(credits)
    size = credits.count()
    if not size:
        return credits.select("nconst", F.lit(1.0).alias("weight"))
    parts = math.ceil(size / part_size)
    titles, people = _credit_parts(credits, parts)
    jump = (1 - stay) * size / people.map(lambda own: len(own[1])).sum()

    def sent(number: int, states: Iterator[tuple]) -> Iterator[tuple]:
        for _, places, _, step, _, _ in states:
            for part, place in places:
                yield part, (number, step[place])

    def received(rows: Iterator[tuple]) -> Iterator[list]:
        yield sorted((row for _, row in rows), key=lambda row: row[0])

    def averaged(number: int, pairs: Iterator[tuple]) -> Iterator[tuple]:
        for own, steps in pairs:
            for title, person, starts in own:
                step = np.concatenate([values for _, values in steps])
                mean = np.bincount(title, step[person]) / np.bincount(title)
                sums = np.split(np.bincount(person, mean[title]), starts)
                for part, _ in steps:
                    yield part, (number, sums[part])

    def moved(keep: float, gain: float) -> Callable[[tuple], tuple]:
        def move(state: tuple) -> tuple:
            total, places, value, step, mean, left = state
            step = keep * step + gain * left
            return total, places, value + step, step, mean, left

        return move

    def settled(pair: tuple) -> tuple:
        (total, places, value, step, mean, _), sums = pair
        change = np.zeros(len(total))
        for (_, place), (_, own) in zip(places, sums):
            change[place] += own
        mean = mean + change / total
        return total, places, value, step, mean, jump / total + stay * mean - value

    def first(own: tuple) -> tuple:
        _, total, places = own
        ones = np.ones(len(total))
        return total, places, ones, 0 * ones, ones, jump / total + stay - 1

    def worst(state: tuple) -> tuple[float, float]:
        _, _, value, _, _, left = state
        return float(np.abs(left).max(initial=0)), float((value + left).min(initial=math.inf))

    def weights(pair: tuple) -> Iterator[tuple[str, float]]:
        (ids, _, _), (total, _, value, _, _, left) = pair
        return zip(pickle.loads(ids), ((value + left) * total / size).tolist())

    centre, radius = 1 - stay / 2, stay / 2  # of the eigenvalues
    keep, gain, rate = 0.0, 1 / centre, radius / centre
    state, done = people.map(first).persist(StorageLevel.MEMORY_AND_DISK), []
    while True:
        left, value = state.map(worst).reduce(lambda a, b: (max(a[0], b[0]), min(a[1], b[1])))
        while done:  # the next state is stored by now
            done.pop().unpersist()
        if left * stay / (1 - stay) <= tolerance * value:
            break
        done.append(state)
        state = state.map(moved(keep, gain))
        steps = state.mapPartitionsWithIndex(sent).partitionBy(parts, int).mapPartitions(received)
        means = titles.zip(steps).mapPartitionsWithIndex(averaged).partitionBy(parts, int).mapPartitions(received)
        state = state.zip(means).map(settled).persist(StorageLevel.MEMORY_AND_DISK)
        following = 1 / (2 * centre / radius - rate)
        keep, gain, rate = following * rate, 2 * following / radius, following
    found = cut_lineage(spark.createDataFrame(people.zip(state).flatMap(weights), "nconst string, weight double", verifySchema=False))
    for kept in (titles, people, state):
        kept.unpersist()
    return found


def person_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_influence(Catalog.from_parquet(spark, folder).principals_rowwise)


def people_on_overlapping_series_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return people_on_overlapping_series(cat.basics, cat.episodes_rowwise, cat.principals_rowwise, cat.names)


def similar_casts_job(spark: SparkSession, folder: str) -> DataFrame:
    cat = Catalog.from_parquet(spark, folder)
    return similar_casts(cat.basics, cat.principals_rowwise)


PEOPLE_ON_OVERLAPPING_SERIES_SQL = CLEANED_TABLES_SQL + """
SELECT r.nconst, n.primaryName, r.series, r.most_at_once, r.first_year
FROM (
    SELECT nconst, any_value(total) AS series, max(running) AS most_at_once, arg_min(year, (-running, year)) AS first_year
    FROM (
        SELECT a.nconst, a.startYear AS year, count(DISTINCT b.series) AS running,
            (SELECT count(*) FROM on_series o WHERE o.nconst = a.nconst) AS total
        FROM on_series a JOIN on_series b
            ON a.nconst = b.nconst AND b.startYear <= a.startYear AND coalesce(b.endYear, 9999) >= a.startYear
        GROUP BY a.nconst, a.startYear
    )
    GROUP BY nconst
) r LEFT JOIN names n ON n.nconst = r.nconst
WHERE r.most_at_once >= 2
""".replace("on_series", """(
    SELECT DISTINCT p.nconst, s.tconst AS series, s.startYear, s.endYear
    FROM principals p
    JOIN (SELECT tconst, parentTconst AS series FROM episodes UNION SELECT tconst, tconst FROM basics) m ON m.tconst = p.tconst
    JOIN basics s ON s.tconst = m.series AND s.titleType = 'tvSeries' AND s.startYear <= coalesce(s.endYear, 9999)
)""")

SIMILAR_CASTS_SQL = CLEANED_TABLES_SQL + """
, casts AS (
    SELECT tconst, list(DISTINCT nconst) AS people
    FROM principals JOIN basics USING (tconst)
    WHERE titleType = 'movie' AND category IN ('actor', 'actress')
    GROUP BY tconst HAVING count(DISTINCT nconst) >= 2
)
SELECT a.tconst AS tconst_a, b.tconst AS tconst_b, len(list_intersect(a.people, b.people)) AS shared_actors,
    shared_actors / (len(a.people) + len(b.people) - shared_actors) AS similarity
FROM casts a JOIN casts b ON a.tconst < b.tconst AND list_has_any(a.people, b.people)
WHERE similarity >= 0.5
"""
