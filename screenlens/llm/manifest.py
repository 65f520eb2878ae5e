"""A Merkle manifest of a table: one digest for all of it, and a short proof for every row.

Every row is hashed to a leaf.  The leaves of a source, in the order of their
ids, form a tree in which up to 16 neighbours are hashed to one parent, and the
roots of the sources form one more tree.  A row's proof is the list of its
siblings on the way up.  Who has it can tell whether the row is unchanged from
the root alone, without reading any other row.

A level is built by joins only.  The node at the first place of each run meets
its siblings in an equijoin with their computed indices, and then emits the
parent, which keeps the digests of the run.  Indices are spread evenly, so a
source with a third of all rows is no heavier for any task.  Texts are read
once and never moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch
from screenlens.operators.ranking import positions

#: Nodes under one parent, at most.
FAN = 16
#: Bytes of a digest.
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 over each field's length in bytes, a colon and its value; ``-`` stands for NULL."""
    values = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _emit_parents(nodes: DataFrame) -> DataFrame:
    """The nodes one level up, each with the ``run`` of digests below it.

    Nodes have a ``tree``, their ``index`` in it, its ``size`` and a ``digest``.
    The first of each run looks for its siblings at their computed indices.
    """
    first = nodes.where((F.col("size") > 1) & (F.col("index") % FAN == 0))
    run = F.sequence("index", F.least(F.col("index") + (FAN - 1), F.col("size") - 1))
    wanted = first.select("tree", "size", F.expr(f"index div {FAN}").alias("parent"), F.explode(run).alias("index"))
    met = wanted.join(nodes.select("tree", "index", "digest"), ["tree", "index"]).groupBy("tree", "parent", "size")
    runs = met.agg(F.sort_array(F.collect_list(F.struct("index", "digest"))).alias("run"))
    runs = runs.withColumn("run", F.aggregate("run", F.lit(b""), lambda done, s: F.concat(done, s["digest"])))
    size = F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size")
    return runs.select("tree", F.col("parent").alias("index"), size, F.unhex(F.sha2(_text(F.col("run")), 256)).alias("digest"), "run")


def _grow(leaves: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Build all trees over ``leaves``, which are nodes with columns of their own.

    The leaves come back with their ``path``, siblings from the lowest level up,
    and beside them the ``digest`` of each tree's root.  There are as many steps
    as the largest tree has levels.
    """
    levels = [scratch.save(leaves)]
    while not levels[-1].where("size > 1").isEmpty():
        levels.append(scratch.save(_emit_parents(levels[-1])))
    roots = reduce(DataFrame.union, [level.where("size = 1").select("tree", "digest") for level in levels])
    slot = (F.col("index") % FAN).cast("int") * DIGEST
    siblings = F.struct(
        F.substring("_run", F.lit(1), slot).alias("before"),
        F.substring("_run", slot + DIGEST + 1, F.lit(FAN * DIGEST)).alias("after"),
    )
    path = F.when(F.col("_run").isNotNull(), F.concat(F.array(siblings), "_higher")).otherwise(F.array())
    paths = levels[-1].withColumn("path", F.array().cast("array<struct<before: binary, after: binary>>"))
    for level in levels[-2::-1]:
        above = paths.select("tree", F.col("index").alias("_parent"), F.col("run").alias("_run"), F.col("path").alias("_higher"))
        own = level.withColumn("_parent", F.expr(f"index div {FAN}")).join(above, ["tree", "_parent"], "left")
        paths = own.withColumn("path", path).drop("_parent", "_run", "_higher")
    return paths, roots


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest of ``docs``, one row for each of its rows.

    Columns: ``doc_id``, ``leaf``, the source's ``subroot``, the ``root`` of all
    and ``path``, the siblings ``before`` and ``after`` the row's node on each
    level.  Rows with equal ids are ordered by their leaves, a NULL id comes
    first, as does the NULL source.  Columns other than ``fields`` are ignored.
    An empty table has an empty manifest.
    """
    scratch = Scratch(docs.sparkSession)
    hashed = docs.select("source", "doc_id", F.unhex(leaf_digest(fields)).alias("digest"))
    numbered = positions(hashed, ["source", "doc_id", "digest"], "at")
    sources = numbered.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    sources = scratch.save(sources.withColumnRenamed("source", "own"))  # its true size decides how it is joined
    leaves = numbered.join(sources, F.col("source").eqNullSafe(F.col("own")))
    leaves = leaves.select("doc_id", "tree", (F.col("at") - F.col("tree")).alias("index"), "size", "digest")
    rows, subroots = _grow(leaves, scratch)

    tops = positions(subroots.withColumnRenamed("tree", "first"), ["first"], "at")
    tops = tops.select("first", F.lit(0).alias("tree"), (F.col("at") - 1).alias("index"), F.lit(tops.count()).cast("long").alias("size"), "digest")
    tops, root = _grow(tops, scratch)
    top = root.first()
    tops = tops.select(F.col("first").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("higher"))
    return rows.join(scratch.save(tops), "tree").select(
        "doc_id",
        _text(F.col("digest")).alias("leaf"),
        _text(F.col("subroot")).alias("subroot"),
        _text(F.lit(bytes(top["digest"]) if top else b"")).alias("root"),
        F.concat("path", "higher").alias("path"),
    )


def proof_digest(path: Column | str = "path") -> Column:
    """SHA-256 over all siblings of a path, level by level."""
    parts = F.transform(path, lambda s: _text(F.concat(s["before"], s["after"])))
    return F.sha2(F.array_join(parts, ""), 256)


def fold(leaf: Column, path: Column | str = "path") -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda done, s: F.sha2(F.concat(_text(s["before"]), done, _text(s["after"])), 256))


def verify(manifest: DataFrame, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``manifest`` with ``folded_root`` and ``verified``: whether ``docs`` still holds each of its rows unchanged.

    Rows are found by ``doc_id``.  A row that is gone has a NULL ``folded_root``.
    Of several rows with one id the unchanged one counts.  Rows that are new in
    ``docs`` are not looked at.
    """
    now = docs.select("doc_id", leaf_digest(fields).alias("now")).groupBy("doc_id").agg(F.collect_set("now").alias("now"))
    found = manifest.join(now.withColumnRenamed("doc_id", "own"), F.col("doc_id").eqNullSafe(F.col("own")), "left")
    leaf = F.when(F.array_contains("now", F.col("leaf")), F.col("leaf")).otherwise(F.array_min("now"))
    folded = found.withColumn("folded_root", fold(leaf)).drop("own", "now")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
