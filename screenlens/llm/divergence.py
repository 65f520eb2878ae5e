"""How the vocabulary of each source differs from that of its language and of the other sources.

Terms are counted by 64-bit digests, so what is shuffled has one width however
long the words are.  Texts come back late: once the frequent digests are known, a
second pass over the documents picks out their terms, with the help of a bitmap
of digests whose size is fixed.  If the smallest and the largest text behind a
digest differ, several terms share it; their counts are split by text.

Comparing sources needs every term of a language for every source.  Terms are
dealt out in blocks, each compares all sources over its terms, and the sums of
the blocks are exact, since all shares are whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch
from screenlens.llm.tokens import text_parts

#: Bytes of text counted together; a longer text is counted alone.
COUNTED_BYTES = 16_000_000
#: Shares are whole parts of this.
WHOLE = 1_000_000_000
#: Added to every count, so that a missing term is not impossible.
SMOOTHING = 5
#: Bits of the bitmap of digests: 4 MB.
BITMAP = 1 << 25
#: Shares of one language, over terms and sources, that a block compares at once.
BLOCK = 1 << 17

#: ASCII letters in lower case, other ASCII characters as spaces, and every byte of longer characters as it is.
BYTES = np.array([b if b > 127 else b | 32 if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def terms_of(texts: pa.Array) -> pa.Array:
    """The words of each text: runs of ASCII letters, in lower case, and of characters beyond ASCII.

    Empty strings stand between separators that follow each other.  No text may be NULL.
    """
    raw = texts.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    data = BYTES[np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    buffers = [None, pa.py_buffer(np.ascontiguousarray(ends - ends[0])), pa.py_buffer(data)]
    return pc.split_pattern(pa.LargeStringArray.from_buffers(len(raw), buffers[1], buffers[2]), " ")


def _counter(bits: int, wanted: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the documents that hold each term, by language, source and digest; those in the bitmap ``wanted`` with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, 0, COUNTED_BYTES):
            terms = terms_of(part.column(0))
            coded = terms.flatten().dictionary_encode()
            known, codes = coded.dictionary, coded.indices.to_numpy()
            digests = np.fromiter(map(xxhash.xxh64_intdigest, known.cast(pa.large_binary()).to_pylist()), np.uint64, len(known))
            digests >>= np.uint64(64 - bits)
            used = pc.not_equal(known, "").to_numpy(zero_copy_only=False)
            if wanted is not None:
                place = digests % np.uint64(BITMAP)
                used &= (wanted.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            document = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())[used[codes]]
            width = max(1, len(known))
            held, hits = np.unique(document * width + codes[used[codes]], return_counts=True)
            document, code = np.divmod(held, width)
            langs, sources = part.column(1).dictionary_encode(), part.column(2).dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            groups, group = np.unique(group, return_inverse=True)
            key, at = np.unique(group[document] * width + code, return_inverse=True)
            group, code = np.divmod(key, width)
            lang, source = np.divmod(groups[group], len(sources.dictionary))
            columns = [
                langs.dictionary.take(pa.array(lang)),
                sources.dictionary.take(pa.array(source)),
                pa.array(digests[code].view(np.int64)),
                pa.array(np.bincount(at, minlength=len(key))),
            ]
            names = ["lang", "source", "digest", "documents"]
            if wanted is not None:
                columns += [pa.array(np.bincount(at, hits, len(key)).astype(np.int64)), known.take(pa.array(code)).cast(pa.string())]
                names += ["hits", "term"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _bitmap(digests: DataFrame) -> np.ndarray:
    """A bit for each remainder of the column ``digest``; always ``BITMAP`` bits, however many rows there are."""
    place = F.pmod("digest", F.lit(BITMAP)) + 1  # buckets of bits are counted from 1
    rows = digests.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(BITMAP // 8, np.uint8)
    for row in rows.collect():  # at most BITMAP / 32768
        own = np.frombuffer(row["bits"], np.uint8)
        out[(row["at"] - 1) * len(own) :][: len(own)] = own
    return out


def _share(hits: Column | str, total: str, terms: str) -> Column:
    """A term's share among all kept ones, in whole parts of ``WHOLE`` and never 0."""
    part = (F.col(hits) if isinstance(hits, str) else hits).cast("decimal(20,0)") + SMOOTHING
    whole = F.greatest(F.col(total) + SMOOTHING * F.col(terms), F.lit(1))
    return F.lit(1).cast("long") + F.call_function("div", part * F.lit(WHOLE), whole.cast("decimal(20,0)"))


def _distances(table: pa.Table) -> pa.Table:
    """For every two sources of a block, how much their shares of its terms differ in all.

    Rows without a digest name the sources, with the share of terms they don't hold.
    """
    base = table.filter(table["digest"].is_null())
    held = table.filter(table["digest"].is_valid())
    names = base["source"].combine_chunks()
    terms = pc.binary_join_element_wise(held["digest"].cast(pa.string()), held["apart"], " ").combine_chunks().dictionary_encode()
    shares = np.repeat(base["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(held["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = held["share"].to_numpy()
    out = np.stack([np.abs(shares - own).sum(1) for own in shares])
    left, right = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(table["lang"][0], len(left))
    return pa.table({"lang": lang, "source": names.take(pa.array(left)), "item": names.take(pa.array(right)), "value": out[left, right]})


def audit_sources(docs: DataFrame, text: str = "text", least_documents: int = 30, top: int = 50, bits: int = 64) -> DataFrame:
    """Compare every source with its language and with the language's other sources.

    A language keeps the terms in at least ``least_documents`` of its documents.
    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (largest value first, ties by item).  In part ``pair`` the items are all
    other sources of the language, and ``value`` is how far apart their shares of
    all kept terms are.  In part ``term`` they are the ``top`` terms that the
    source uses more than its language does, and ``value`` is by how much.

    NULL texts, languages and sources count as empty.  Repeated rows are
    documents of their own, other columns are ignored.  A source without kept
    terms is compared as well.  Digests have ``bits`` bits; fewer than 64 only
    make shared ones more frequent.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    filled = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "text"), ("lang", "lang"), ("source", "source"))]
    rows = docs.select(*filled)
    schema = "lang string, source string, digest long, documents long"

    counted = rows.select("text", "lang", F.lit("").alias("source")).mapInArrow(_counter(bits, None), schema)
    frequent = counted.groupBy("lang", "digest").agg(F.sum("documents").alias("n")).where(F.col("n") >= least_documents)
    wanted = spark.sparkContext.broadcast(_bitmap(frequent))
    found = scratch.save(rows.mapInArrow(_counter(bits, wanted), f"{schema}, hits long, term string"))

    texts = scratch.save(found.groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last")))
    shared = texts.where("text <> last").select("digest", F.lit(True).alias("shared"))
    if shared.isEmpty():
        apart = found.withColumn("apart", F.lit(""))
    else:
        apart = found.join(shared, "digest", "left").withColumn("apart", F.when(F.col("shared"), F.col("term")).otherwise(""))
    counts = scratch.save(apart.groupBy("lang", "source", "digest", "apart").agg(F.sum("documents").alias("documents"), F.sum("hits").alias("hits")))
    kept = counts.groupBy("lang", "digest", "apart").agg(F.sum("documents").alias("n"), F.sum("hits").alias("lang_hits"))
    kept = scratch.save(kept.where(F.col("n") >= least_documents).drop("n"))
    held = counts.drop("documents").join(kept, ["lang", "digest", "apart"])

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_hits").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("hits").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") * F.max("terms") / BLOCK).alias("blocks"))
    groups = scratch.save(groups.join(sizes, "lang").withColumn("blocks", F.greatest("blocks", F.lit(1))))
    shares = held.join(groups, ["lang", "source"]).withColumns({"share": _share("hits", "total", "terms"), "usual": _share("lang_hits", "lang_total", "terms")})
    shares = scratch.save(shares.select("lang", "source", "digest", "apart", "share", "usual", "blocks"))

    block = F.pmod(F.xxhash64("digest", "apart"), F.col("blocks")).alias("block")
    dealt = shares.select("lang", block, "source", "digest", "apart", "share")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    base = groups.select("lang", every, "source", F.lit(None).cast("long"), F.lit(""), _share(F.lit(0), "total", "terms"))
    apart_by_block = dealt.union(base).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = apart_by_block.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    above = shares.where("share > usual").withColumn("value", F.col("share") - F.col("usual"))
    best = above.withColumn("rank", F.rank().over(own)).where(F.col("rank") <= top).drop("rank")  # all that tie for the last place
    best = best.join(texts, "digest").withColumn("item", F.when(F.col("apart") == "", F.col("text")).otherwise(F.col("apart")))

    ranked = F.row_number().over(own.orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    parts = [df.withColumn("part", F.lit(name)).select(*columns, ranked) for df, name in ((pairs, "pair"), (best, "term"))]
    return parts[0].union(parts[1].where(F.col("rank") <= top))


def source_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
