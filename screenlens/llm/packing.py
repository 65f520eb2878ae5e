"""Packing documents into training sequences of a fixed window.

A document's token ids are cut into full windows and one shorter rest.  Rests
are sorted into length classes, few enough that their histogram fits anywhere
whatever the corpus holds.  Shallow combinations of classes that fill a window
are the columns of a matrix, and non-negative least squares finds how often to
repeat each one so that together they use up the histogram.  The repeat counts
are rounded down, and what they leave over is packed greedily.

Only the histogram goes to the driver.  The rows of pieces are numbered per
class by counts per task, so no class is ever gathered in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch, small_arrow_batches
from screenlens.llm.tokens import TokenEncoder, default_tokenizer, text_parts

#: Lengths of a class differ by at most this fraction.
CLASS_STEP = 32

PIECE = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, shard int, class int, nth long"


def class_lengths(window: int) -> np.ndarray:
    """The longest piece of each length class, ascending; the last is the full window."""
    out = [1]
    while out[-1] < window:
        out.append(min(window, out[-1] + max(1, out[-1] // CLASS_STEP)))
    return np.array(out, np.int64)


def combinations_filling(lengths: np.ndarray, window: int) -> np.ndarray:
    """One row per combination, one column per class: how many pieces of the class it holds.

    A combination has one piece, a pair, or a pair repeated as often as it fits,
    each topped up with the longest piece that still fits.
    """
    rows = set()
    for a in range(len(lengths)):
        for b in range(-1, a + 1):
            size = lengths[a] + (lengths[b] if b >= 0 else 0)
            for times in {1, int(window // size)} if size <= window else ():
                top = int(np.searchsorted(lengths, window - size * times, "right")) - 1
                rows.add((a, b, times, top))
    out = np.zeros((len(rows), len(lengths)), np.int64)
    for row, (a, b, times, top) in zip(out, sorted(rows)):
        row[a] += times
        for extra, n in ((b, times), (top, 1)):
            if extra >= 0:
                row[extra] += n
    return out[out @ lengths > window - window // 32]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, (b - a[:, active] @ x[active]) @ a)
        if gain.max(initial=-np.inf) <= tolerance:
            break
        active[gain.argmax()] = True
        while active.any():
            own = np.flatnonzero(active)
            held = a[:, own]
            best = np.linalg.solve(held.T @ held + 1e-9 * np.eye(len(own)), held.T @ b)
            if best.min() > 0:
                x[:] = 0
                x[own] = best
                break
            falling = best <= 0
            step = (x[own][falling] / (x[own][falling] - best[falling] + 1e-300)).min()
            x[own] += step * (best - x[own])
            active &= x > 1e-12
            x[~active] = 0
    return x


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[int, np.ndarray]]:
    """Combinations and how often to use each, so that every piece of the histogram is used once."""
    lengths, left = class_lengths(window), histogram.astype(np.int64).copy()
    plan = []

    def use(row: np.ndarray, most: float = np.inf) -> None:
        held = row > 0
        times = int(min(most, (left[held] // row[held]).min()))
        if times:
            plan.append((times, row))
            left[:] -= times * row

    full = np.zeros(len(lengths), np.int64)
    full[-1] = 1
    use(full)
    rows = combinations_filling(lengths[:-1], window)
    rows = np.hstack((rows, np.zeros((len(rows), 1), np.int64)))
    rows = rows[(left >= rows).all(1)]
    if len(rows):
        repeats = non_negative_least_squares(rows.T.astype(float), left.astype(float))
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 1)]:
            use(rows[i], repeats[i])
    while left.any():
        row, room = np.zeros(len(lengths), np.int64), window
        for c in np.flatnonzero(left)[::-1]:
            row[c] = min(left[c], room // lengths[c])
            room -= row[c] * lengths[c]
        use(row)
    return plan


def token_pieces(docs: DataFrame, text: str, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """One row per piece of at most ``window`` ids, numbered within its task and length class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = TokenEncoder.shared(tokenizer), class_lengths(window)
        shard, seen = TaskContext.get().partitionId(), np.zeros(len(lengths), np.int64)
        for part in text_parts(batches, 1):
            ids, ends = encoder.encode(part.column(1), end_id)
            tokens = np.diff(ends)
            count = -(-tokens // window)
            doc = np.repeat(np.arange(len(tokens)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * window
            length = np.minimum(window, tokens[doc] - start)
            raw, low = memoryview(ids.astype("<u4", copy=False)).cast("B"), (ends[doc] + start) * 4
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(low.tolist(), (low + 4 * length).tolist())]
            own = np.searchsorted(lengths, length)
            nth = pd.Series(own).groupby(own).cumcount().to_numpy() + seen[own]
            seen += np.bincount(own, minlength=len(lengths))
            columns = [start, length, crc, tokens[doc], np.full(len(doc), shard, np.int32), own.astype(np.int32), nth]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "shard", "class", "nth"]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(doc)), *map(pa.array, columns)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, PIECE.format(kind))


def _sequence_ids(plan: list[tuple[int, np.ndarray]], classes: int):
    """A function from a piece's class and number within it to its sequence."""
    spans: list[list[tuple[int, int, int]]] = [[(0, 0, 1)] for _ in range(classes)]
    used, sequence = np.zeros(classes, np.int64), 0
    for times, row in plan:
        for c in np.flatnonzero(row):
            spans[c].append((int(used[c]), sequence, int(row[c])))
        used += times * row
        sequence += times
    tables = [np.array(s, np.int64).T for s in spans]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, number = batch.pop("class").to_numpy(), batch.pop("number").to_numpy()
            out = np.zeros(len(batch), np.int64)
            for c in np.unique(own):
                mine, (first, base, each) = own == c, tables[c]
                at = np.searchsorted(first, number[mine], "right") - 1
                out[mine] = base[at] + (number[mine] - first[at]) // each[at]
            yield batch.assign(sequence_id=out)

    return run


def pack(
    docs: DataFrame, text: str = "text", tokenizer: str | None = None, end_id: int = 1, window: int = 2048
) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (checksum of its ids as little-endian 32-bit
    integers), ``doc_tokens`` (all ids of the document, with ``end_id``),
    ``sequence_id`` and ``offset`` in the sequence, without gaps from 0.

    NULL and empty texts hold ``end_id`` alone.  Repeated rows and rows without
    a ``doc_id`` are documents of their own; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    with small_arrow_batches(docs.sparkSession):
        pieces = scratch.save(token_pieces(docs, text, tokenizer or default_tokenizer(), end_id, window))
    counts = scratch.save(pieces.groupBy("shard", "class").count())
    histogram = np.zeros(len(class_lengths(window)), np.int64)
    for row in counts.groupBy("class").agg(F.sum("count").alias("n")).collect():  # at most one row per class
        histogram[row["class"]] = row["n"]
    before = Window.partitionBy("class").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "class", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["shard", "class"]).withColumn("number", F.col("base") + F.col("nth"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "number").mapInPandas(
        _sequence_ids(plan_sequences(histogram, window), len(histogram)),
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long",
    )
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
