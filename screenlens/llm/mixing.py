"""Mixing sources to target weights.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  Bisection finds the exponent that
comes nearest to a target entropy of the weights while no source is repeated
more often than a limit.  Every document is used at least once.

The mixture is a sequence of blocks with equal token budgets.  Each source runs
through its documents in a new random order every epoch, and each block takes
the next part of every source, as much as its weight says.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch

#: Bits of the random order, and those of them that number the slices of an epoch.
ORDER_BITS, SLICE_BITS = 52, 12
#: Between Chinese or Thai (1.5) and plain English (5) in a byte-level BPE vocabulary of 50,000.
BYTES_PER_TOKEN = 2.5


def token_estimate(text: str) -> Column:
    """About how many tokens a text has, with one end mark, from its UTF-8 bytes; NULL counts as empty.

    Unlike words, bytes also measure text that is written without spaces.
    """
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN).cast("long") + 1


def weights(tokens: list[int], exponent: float) -> list[float]:
    """The normalised weights of sources with these token counts."""
    raised = [(t / max(tokens)) ** exponent for t in tokens]
    return [r / sum(raised) for r in raised]


def repeats(tokens: list[int], exponent: float) -> list[float]:
    """How often each source is used when the least repeated one is used once."""
    return [(t / max(tokens)) ** (exponent - 1) for t in tokens]


def find_exponent(tokens: list[int], entropy: float, max_repeats: float) -> float:
    """The exponent whose weights come nearest to ``entropy`` (bits) from below within ``max_repeats``."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        bits = -sum(w * math.log2(w) for w in weights(tokens, middle) if w)
        if bits > entropy or max(repeats(tokens, middle)) > max_repeats:
            low = middle
        else:
            high = middle
    return high


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch's random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("_key")), 64 - ORDER_BITS)


class Mixture:
    """A mixture of ``docs``: the weight of each source and what it means for each document.

    ``docs`` has ``doc_id``, a text and a source; NULL is a source like any
    other, and there should be no more sources than fit in a list.  ``entropy``
    is a share of the highest possible one.  Repeated rows and rows without a
    ``doc_id`` are documents of their own.
    """

    def __init__(
        self, docs: DataFrame, text: str = "text", source: str = "source", entropy: float = 0.95,
        max_repeats: float = 2.0, block_tokens: int = 1 << 18, seed: int = 42,
    ):
        self.docs, self.seed = docs.withColumn("_key", F.xxhash64("doc_id", text)), seed
        self.source, self.scratch = source, Scratch(docs.sparkSession)
        named = self.docs.select("doc_id", F.col(source).alias("source"), "_key", token_estimate(text).alias("tokens"))
        self.sized = self.scratch.save(named)
        rows = self.sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()  # one row per source
        tokens = [row["tokens"] for row in rows] or [1]
        self.exponent = find_exponent(tokens, entropy * math.log2(len(tokens)), max_repeats)
        shares, used = weights(tokens, self.exponent), repeats(tokens, self.exponent)
        self.blocks = max(1, math.ceil(sum(map(math.prod, zip(tokens, used))) / block_tokens))
        plan = [(r["source"], r["tokens"], w, u) for r, w, u in zip(rows, shares, used)]
        schema = "source string, source_tokens long, weight double, repeats double"
        self.sources = self.scratch.save(docs.sparkSession.createDataFrame(plan, schema).coalesce(1))

    def schedule(self) -> DataFrame:
        """One row per use of a document: ``doc_id``, ``source``, ``weight``, ``tokens``, ``epoch``, ``block``, ``position``."""
        own = self.sources.withColumnRenamed("source", "_source")
        rows = self.sized.join(F.broadcast(own), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("repeats") - 1e-9).cast("int") - 1)))
        rows = rows.withColumn("order", _order(F.col("epoch"), self.seed))
        rows = rows.withColumn("slice", F.shiftright("order", ORDER_BITS - SLICE_BITS))
        # Slices are counted first, so running totals never need a whole source in one place.
        keys = ["source", "epoch", "slice"]
        before = Window.partitionBy("source", "epoch").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        slices = rows.groupBy(*keys).agg(F.sum("tokens").alias("n"))
        slices = slices.select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
        slices = slices.toDF(*(f"_{c}" for c in slices.columns))
        within = Window.partitionBy(*keys).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("earlier", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        at = (F.col("epoch") * F.col("source_tokens") + F.col("_base") + F.col("earlier")) / F.col("source_tokens")
        rows = rows.join(slices, same).withColumn("at", at / F.col("repeats")).where("at < 1")
        rows = rows.withColumn("block", F.floor(F.col("at") * self.blocks))
        shuffled = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(self.seed), "epoch", "_key"), "doc_id")
        rows = rows.withColumn("position", F.row_number().over(shuffled))
        return rows.select("doc_id", "source", "weight", "tokens", "epoch", "block", "position", "order")

    def documents(self) -> DataFrame:
        """The rows of ``docs``, each as often as the schedule uses it; the texts aren't shuffled.

        All epochs but the last hold every document; the last one holds those up
        to a point in its random order, which is all that has to be looked up.
        """
        last = self.schedule().groupBy("source").agg(F.max(F.struct("epoch", "order")).alias("last"))
        last = last.select(F.col("source").alias("_last_source"), F.col("last.epoch").alias("_epoch"), F.col("last.order").alias("_until"))
        plan = self.scratch.save(last.coalesce(1))
        rows = self.docs.join(F.broadcast(plan), F.col(self.source).eqNullSafe(F.col("_last_source")))
        uses = F.col("_epoch") + F.when(_order(F.col("_epoch"), self.seed) <= F.col("_until"), 1).otherwise(0)
        rows = rows.withColumn("_use", F.explode(F.sequence(F.lit(1), uses)))
        return rows.drop("_key", "_last_source", "_epoch", "_until", "_use")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """When the mixture of all sources uses each document."""
    return Mixture(spark.read.parquet(f"{folder}/documents.parquet")).schedule().drop("order")
