"""Quality rules whose cutoffs keep a promise about the good documents they reject.

Each rule compares one measure of a text with a cutoff.  Labelled documents
decide the cutoffs, separately for each stratum: a cutoff is allowed only if an
exact binomial test shows that it rejects at most a share ``risk`` of good
documents.  Cutoffs of one rule are tested from the most lenient one on until
the first failure, which needs no correction, and the error level is divided by
the number of rules and strata.  Among the allowed cutoffs the rule takes the
one that best separates bad from good documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch
from screenlens.llm.tokens import text_parts

#: Bytes of text measured together; a longer text is measured alone.
MEASURED_BYTES = 8_000_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouts"]
#: The measures that rules look at, as parts in a thousand.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "copied_lines": ("n_dup_lines", "n_lines"),
    "shouts": ("n_shouts", "n_words"),
}
STEPS = 1000
#: Bad documents of all strata count as so many of each one's own.
BORROWED = 50


def _bytes_table(values: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


SPACE = _bytes_table(b" \t\n\x0b\x0c\r")
SYMBOL = _bytes_table(b"#*$%&|<>")


def _codes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each of the byte strings that ``data`` holds one after another: equal ones, equal numbers."""
    ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), buffers).dictionary_encode().indices.to_numpy()


def _repeated_words(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three words that their document holds twice or more."""
    out = np.zeros(len(word), bool)
    at = np.flatnonzero(doc[:-2] == doc[2:]) if len(word) > 2 else np.zeros(0, np.int64)
    # A window can only be repeated if its first two words are: a hash of them leaves few to compare.
    pair = (doc[at].astype(np.uint64) << np.uint64(32)) ^ word[at].astype(np.uint64)
    pair = pair * np.uint64(0x9E3779B97F4A7C15) + word[at + 1].astype(np.uint64)
    at = at[pd.Series(pair).duplicated(keep=False).to_numpy()]
    key, size = doc[at].astype(np.int64), int(word.max(initial=0)) + 1
    for step in range(3):
        key = pd.factorize(key)[0] * size + word[at + step]
    at = at[pd.Series(key).duplicated(keep=False).to_numpy()]
    for step in range(3):
        out[at + step] = True
    return out


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text; NULL counts as empty.

    Words end at ASCII white space.  ``n_dup_lines`` are lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in three-word windows
    found more than once, ``n_shouts`` the exclamation marks.
    """
    raw, n = texts.fill_null("").cast(pa.large_binary()), len(texts)
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + n + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return {name: np.zeros(n, np.int64) for name in COUNTS}
    filled = np.flatnonzero(np.diff(ends))
    starts = ends[filled]

    def totals(flags: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        out[filled] = np.add.reduceat(flags, starts, dtype=np.int64)
        return out

    visible = ~SPACE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    begins[starts] = visible[starts]
    n_words = totals(begins)
    doc = np.repeat(np.arange(n), n_words)
    first = np.flatnonzero(begins)
    words = _codes(data[visible], np.add.reduceat(visible, first, dtype=np.int64)) if len(first) else first
    repeated = _repeated_words(doc, words)

    newline = data == 10
    opens = np.union1d(starts, np.flatnonzero(newline[:-1]) + 1)
    line_doc = filled[np.searchsorted(starts, opens, "right") - 1]
    lines = _codes(data[~newline], np.add.reduceat(~newline, opens, dtype=np.int64)).astype(np.int64)
    used = np.add.reduceat(begins, opens, dtype=np.int64) > 0
    copies = pd.Series(line_doc[used] * len(opens) + lines[used]).duplicated().to_numpy()
    counts = [
        n_words,
        totals(visible & ((data & 0xC0) != 0x80)),
        totals(SYMBOL[data]),
        np.bincount(line_doc[used][copies], minlength=n),
        np.bincount(doc[repeated], minlength=n),
        np.bincount(line_doc[used], minlength=n),
        totals(data == ord("!")),
    ]
    return dict(zip(COUNTS, counts))


def measure(docs: DataFrame, text: str = "text", *keep: str) -> DataFrame:
    """The ``COUNTS`` of every row of ``docs``, with its columns ``keep``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, 0, MEASURED_BYTES):
            counts = measure_texts(part.column(0))
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *map(pa.array, counts.values())], [*keep, *counts])

    kinds = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep]
    return docs.select(text, *keep).mapInArrow(run, ", ".join(kinds + [f"{name} long" for name in COUNTS]))


def level(rule: str) -> Column:
    """A rule's measure in whole parts of ``STEPS``, at most ``STEPS``; 0 for texts without words."""
    part, whole = RULES[rule]
    return F.coalesce(F.least(F.expr(f"try_divide({part} * {STEPS}, {whole})").cast("int"), F.lit(STEPS)), F.lit(0))


def binomial_tail(k: int, n: int, share: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials that each succeed with chance ``share``."""
    if k >= n * share:
        return 1.0
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = total = math.exp(log + k * math.log(share) + (n - k) * math.log1p(-share))
    while k > 0 and term > total * 1e-17:  # below the mean, terms fall quickly
        term *= k / (n - k + 1) * (1 - share) / share
        total += term
        k -= 1
    return total


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The highest level a text may have, from counts of labelled texts per level; None for no cutoff."""
    n, allowed = int(good.sum()), []
    rejected = n - np.cumsum(good)
    for cutoff in range(STEPS - 1, -1, -1):
        if binomial_tail(int(rejected[cutoff]), n, risk) > error:
            break
        allowed.append(cutoff)
    caught = (bad.sum() - np.cumsum(bad))[allowed] / max(1, bad.sum())
    gain = caught - 50 * rejected[allowed] / max(1, n)  # a lost good text weighs much more than a bad one kept
    if not len(gain) or gain.max() <= 0:
        return None
    best = np.array(allowed)[gain >= gain.max() - 1e-12]
    return int(best[len(best) // 2])  # halfway between the labelled good and bad texts


def learn_cutoffs(
    labelled: DataFrame, stratum: str = "lang", good: str = "quality", risk: float = 0.05, error: float = 0.05
) -> dict[tuple[str | None, str], int]:
    """Cutoffs by stratum and rule, from measured rows with a label 1 (good) or 0.

    With a chance of ``1 - error``, every cutoff at once rejects at most a share
    ``risk`` of its stratum's good documents.  NULL is a stratum like any other.
    What bad documents look like is learned from a stratum's own and, the fewer
    it has the more, from those of all strata.  The good ones that prove a cutoff
    are always a stratum's own.  One without an entry has no cutoff.
    """
    name = F.col(stratum).cast("string").alias("stratum")
    levels = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), level(rule).alias("level")) for rule in RULES]))
    rows = labelled.where(F.col(good).isin(0, 1)).select(name, F.col(good).alias("good"), levels.alias("of"))
    counts: dict[tuple[str | None, str], np.ndarray] = {}  # bad and good documents by level
    for row in rows.groupBy("stratum", "good", "of.rule", "of.level").count().collect():  # at most STEPS a rule
        own = counts.setdefault((row["stratum"], row["rule"]), np.zeros((2, STEPS + 1), np.int64))
        own[row["good"], row["level"]] += row["count"]
    pooled = {rule: sum((own[0] for key, own in counts.items() if key[1] == rule), np.zeros(STEPS + 1)) for rule in RULES}
    out = {}
    for key, own in counts.items():
        every = pooled[key[1]]
        cutoff = choose_cutoff(own[1], own[0] + BORROWED * every / max(1, every.sum()), risk, error / len(counts))
        if cutoff is not None:
            out[key] = cutoff
    return out


def passes(cutoffs: dict[tuple[str | None, str], int], stratum: str = "lang") -> Column:
    """Whether a measured row is within every cutoff of its stratum."""
    kept = F.lit(True)
    for (own, rule), cutoff in cutoffs.items():
        kept &= ~F.col(stratum).cast("string").eqNullSafe(F.lit(own)) | (level(rule) <= cutoff)
    return kept


def judge(docs: DataFrame, labels: DataFrame, text: str = "text", stratum: str = "lang", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` measured and judged.

    Columns: ``doc_id``, the stratum, those named by ``keep``, ``COUNTS``,
    ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality``; of several labels of a document
    the worst counts, and others than 0 and 1 don't.  Texts of fewer than 50
    words, or with more than half of them in repeated windows, fail at once, NULL
    and empty texts among them.  The others are kept unless a rule's cutoff
    rejects them.  Strata whose labels are too few to prove a cutoff have none.
    """
    measured = Scratch(docs.sparkSession).save(measure(docs, text, *dict.fromkeys(["doc_id", stratum, *keep])))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = learn_cutoffs(measured.where(~failed).join(known, "doc_id"), stratum)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(cutoffs, stratum))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their columns, whatever their names."""
    used = ["doc_id", "text", "lang"]
    rest = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("_rest")
    kept = judge(docs.select(*used, rest), labels, keep=("text", "_rest")).where("kept")
    return kept.select(*[F.col(c) if c in used else F.col("_rest")[c].alias(c) for c in docs.columns])


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs learned from the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = judge(docs, labels)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
