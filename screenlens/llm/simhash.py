"""Near-duplicate documents by SimHash fingerprints and anchor points.

A document's 64-bit fingerprint holds, for each bit, the majority over the
hashes of its word shingles.  Documents link when their fingerprints differ in
at most ``max_bits`` bits, and linked documents form groups.

Candidate search covers the fingerprints with anchors.  The 64 bits are cut
into three blocks, so two fingerprints within 4 (at most 5) bits agree in some
block up to one bit.  In each block a covering code supplies the anchors: the
perfect Hamming code on 15 bits and every value of the other bits, which puts
each value within one bit of an anchor.  A fingerprint settles at its nearest
anchor and visits all anchors within covering radius plus one; settlers and
visitors of an anchor are compared exactly.  No pair is missed, whatever the
data, and no bucket is capped: an anchor with many settlers is split into
cells, each visited by the same visitors.

Equal fingerprints are searched once, and each comparing task emits a spanning
forest of the links it finds instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.components import connected_components
from screenlens.llm.scratch import Scratch
from screenlens.llm.tokens import release_memory

#: First bit and width of each block of a fingerprint.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Bits of a block that the Hamming code covers; the others are matched as they are.
HAMMING_BITS = 15
#: Settlers of one anchor that one cell holds in memory.
CELL = 4096
#: Pairs compared at once.
PAIRS = 1 << 21
#: Shingle hashes whose bits are counted at once.
HASHES = 1 << 17


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text as an unsigned 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  Each run of
    ``shingle`` words, repeats included, is hashed with XXH64 (seed 42); a text
    with fewer words is one shingle, a text without words or NULL gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, last, HASHES):
        part = hashes[at : at + HASHES]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _anchor_masks(width: int) -> list[tuple[np.ndarray, int]]:
    """By syndrome of the Hamming part: the changes that lead from a block to each anchor
    within 2 bits, and the change that leads to the nearest one."""
    places = [1 << (i - 1) for i in range(1, HAMMING_BITS + 1)]
    free = [1 << i for i in range(HAMMING_BITS, width)]
    out = []
    for syndrome in range(HAMMING_BITS + 1):
        nearest = places[syndrome - 1] if syndrome else 0
        masks = {nearest} | {nearest | f for f in free}
        if syndrome:
            masks |= {places[i - 1] | places[(i ^ syndrome) - 1] for i in range(1, HAMMING_BITS + 1) if i != syndrome}
        else:
            masks |= {a | b for a, b in combinations(free, 2)}
        out.append((np.array(sorted(masks), np.int64), nearest))
    return out


def _syndromes() -> np.ndarray:
    """For each value of the Hamming part, the exclusive or of the places of its set bits."""
    values = np.arange(1 << HAMMING_BITS)
    out = np.zeros(len(values), np.int64)
    for place in range(1, HAMMING_BITS + 1):
        out ^= np.where(values >> (place - 1) & 1, place, 0)
    return out


def _anchors(visitors: bool):
    """Rows ``anchor, fingerprint``: the nearest anchor in each block, or all that a fingerprint visits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        syndromes = _syndromes()
        tables = {width: _anchor_masks(width) for _, width in BLOCKS}
        for batch in batches:
            for at in range(0, len(batch), 50_000):
                prints = batch["fingerprint"].to_numpy()[at : at + 50_000]
                for number, (first, width) in enumerate(BLOCKS):
                    block = (prints >> first) & ((1 << width) - 1)
                    kind = syndromes[block & ((1 << HAMMING_BITS) - 1)]
                    for syndrome, (masks, nearest) in enumerate(tables[width]):
                        own, values = prints[kind == syndrome], block[kind == syndrome]
                        masks = masks if visitors else np.array([nearest])
                        anchors = (number << 32) | (values[:, None] ^ masks)
                        yield pd.DataFrame({"anchor": anchors.ravel(), "fingerprint": np.repeat(own, len(masks))})

    return run


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connect the same nodes as the links ``a`` - ``b``."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def _compare(max_bits: int):
    """Links between settlers and visitors; rows come sorted by cell, settlers first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_cell, held = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cells = np.concatenate((held_cell, batch[["anchor", "cell"]].to_numpy(np.int64)))
            prints = np.concatenate((held, batch["fingerprint"].to_numpy()))
            settled = np.concatenate((np.ones(len(held), bool), ~batch["visits"].to_numpy(bool)))
            new = np.concatenate(([True], (cells[1:] != cells[:-1]).any(1)))
            group = np.cumsum(new) - 1
            first, settlers = np.flatnonzero(new), np.bincount(group, settled).astype(np.int64)
            visits = np.flatnonzero(~settled)
            n = settlers[group[visits]]
            visits, n = visits[n > 0], n[n > 0]
            bounds = np.searchsorted(np.cumsum(n), np.arange(0, n.sum() + PAIRS, PAIRS), "left")
            for low, high in zip(bounds, [*bounds[1:], len(n)]):
                who, m = visits[low:high], n[low:high]
                if not len(who):
                    continue
                there = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(first[group[who]], m)
                a, b = prints[np.repeat(who, m)], prints[there]
                near = (np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= max_bits) & (a != b)
                if near.any():
                    x, y = spanning_links(a[near], b[near])
                    yield pd.DataFrame({"a": x, "b": y})
            last = settled & (group == group[-1]) if len(group) else settled
            held_cell, held = cells[last], prints[last]
        release_memory()

    return run


def near_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect exactly the fingerprints connected by differences of at most ``max_bits``.

    ``prints`` has a column ``fingerprint`` of distinct longs.  ``max_bits``
    may be 0 to 5: with three blocks, more could differ in two bits of each.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be between 0 and 5")
    settled = prints.select("fingerprint").mapInPandas(_anchors(False), "anchor long, fingerprint long")
    visiting = prints.select("fingerprint").mapInPandas(_anchors(True), "anchor long, fingerprint long")
    scratch = Scratch(prints.sparkSession)
    crowded = settled.groupBy("anchor").count().where(F.col("count") > CELL)
    crowded = scratch.save(crowded.select("anchor", F.ceil(F.col("count") / CELL).cast("int").alias("cells")))
    rows = settled.withColumn("visits", F.lit(False)).union(visiting.withColumn("visits", F.lit(True)))
    rows = rows.join(crowded, "anchor", "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
    one = F.array(F.pmod(F.xxhash64("fingerprint"), "cells").cast("int"))
    cells = F.when(F.col("visits"), F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(one)
    rows = rows.select("anchor", F.explode(cells).alias("cell"), "visits", "fingerprint")
    rows = rows.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell", "visits")
    return rows.mapInPandas(_compare(max_bits), "a long, b long")


def _named_groups(prints: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """For each fingerprint its ``component_id`` and, where that id has several texts, the one that names the group."""
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(near_fingerprints(distinct, max_bits))
    groups = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = scratch.save(groups.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    named = groups.where("first is not null").groupBy("group").agg(F.min(F.struct("first", "fingerprint")).alias("own"))
    named = groups.join(named, "group", "left")
    return scratch.save(named.select("fingerprint", F.col("own.first").alias("component_id"), F.col("own.fingerprint").alias("chosen")))


def near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the document's group of near
    duplicates, its own if it has none.  NULL and empty texts have fingerprint
    0 and link like any other.  A row whose ``doc_id`` is NULL keeps a row but
    never names a group; if a group has no other, its ``component_id`` is NULL.
    Repeated rows give repeated rows; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    prints = scratch.save(fingerprints(docs, text, shingle))
    named = _named_groups(prints, max_bits, scratch)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, fingerprints written as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps its smallest ``doc_id``.

    Columns are unchanged.  Rows that share a ``doc_id`` are documents of their
    own: of near duplicates among them one stays.  Rows without a ``doc_id``
    can't be told apart and all stay.
    """
    scratch = Scratch(docs.sparkSession)
    prints = scratch.save(fingerprints(docs, text, shingle))
    keep = _named_groups(prints, max_bits, scratch).where("fingerprint = chosen").select(F.col("component_id").alias("doc_id"), "fingerprint")
    repeated = scratch.save(prints.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    unnamed = docs.where("doc_id is null")
    if repeated.isEmpty():
        return docs.join(keep, "doc_id", "left_semi").unionByName(unnamed)
    kept = docs.join(keep.join(repeated, "doc_id", "left_anti"), "doc_id", "left_semi")
    # Only texts with a repeated id are hashed again, to tell which of them stay.
    rows = docs.join(repeated, "doc_id", "left_semi")
    rest = F.struct(F.col("doc_id"), F.struct(*docs.columns).alias("row")).alias("doc_id")
    again = fingerprints(rows.select(text, rest), text, shingle).select("doc_id.*", "fingerprint")
    again = again.join(keep, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return kept.unionByName(again.select("row.*")).unionByName(unnamed)
