"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts each letter of a word
from the four characters before it.  A text goes to the language whose model
has the lowest cross-entropy per character.  A text that even this model finds
much stranger than the labelled texts of its language is rejected.

The n-grams of all languages lie in sorted arrays of 64-bit hashes, each entry
with one value per language, so a lookup is a binary search.  Texts repeat
their words, so each distinct word of a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch
from screenlens.llm.tokens import text_parts

ORDER = 5
#: Spaces between words: a word's first letters see only these as context.
GAP = " " * (ORDER - 1)
#: Number of characters the models share out the last probability mass over.
ALPHABET = 1 << 12
#: Characters of a text that count as independent evidence in ``score``.
EVIDENCE = 20
#: Bytes of text scored together; a longer text is scored alone.
SCORED_BYTES = 8_000_000
#: Distinct words whose letters are looked up together.
WORDS = 50_000
UNKNOWN = "und"
#: Share of texts that are less strange than what the limit of rejection is reckoned from.
USUAL = 0.95
#: Strangeness grows as this power of rarity: real texts hold repeated words, capitals and codes.
TAIL = 0.5
#: A language's own spread counts as much as that of all languages if it has so many texts.
BORROWED = 20
#: Standard deviations in a median distance of normal values.
NORMAL = 1.4826


def _hashes(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    out = np.full(len(chars), chars.shape[1], np.uint64)
    for column in chars.T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Table:
    """Sorted hashes with one row of values each; ``missing`` stands for all others."""

    keys: np.ndarray
    values: np.ndarray
    missing: float

    @classmethod
    def build(cls, chars: np.ndarray, language: np.ndarray, value: np.ndarray, count: int, missing: float) -> Table:
        keys, at = np.unique(_hashes(chars), return_inverse=True)
        values = np.full((len(keys) + 1, count), missing, np.float32)
        values[at, language] = value
        return cls(keys, values, missing)

    def find(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of each row of code points, and which rows are in the table."""
        wanted = _hashes(chars)
        at = np.searchsorted(self.keys, wanted)
        found = np.zeros(len(wanted), bool)
        inside = at < len(self.keys)
        found[inside] = self.keys[at[inside]] == wanted[inside]
        return self.values[np.where(found, at, len(self.keys))], found


class CharacterModels:
    """Kneser-Ney models of several languages over the same character n-grams."""

    def __init__(
        self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ):
        """``grams`` holds ``ORDER`` code points a row, each row once per language.

        ``discounts`` has a row for each length of n-grams, from 1 on, and a column for each language.
        """
        self.languages = languages
        self.levels: list[tuple[Table, Table]] = []
        own, chars, counts = language, grams, counts.astype(np.float64)
        for size in range(ORDER, 0, -1):
            rows = pd.DataFrame({"language": own, "context": _hashes(chars[:, :-1]) if size > 1 else 0, "n": counts})
            totals = rows.groupby(["language", "context"])["n"]
            discount = discounts[size - 1][own]
            total, kinds = totals.transform("sum").to_numpy(), totals.transform("size").to_numpy()
            seen = Table.build(chars, own, (counts - discount) / total, len(languages), 0.0)
            rest = Table.build(chars[:, :-1], own, discount * kinds / total, len(languages), 1.0)
            self.levels.insert(0, (seen, rest))
            # The next shorter n-grams count the different characters seen before them.
            shorter = pd.DataFrame({"language": own, "gram": _hashes(chars[:, 1:]) if size > 1 else 0})
            first = ~shorter.duplicated().to_numpy()
            counts = shorter.groupby(["language", "gram"])["gram"].transform("size").to_numpy(np.float64)[first]
            own, chars = own[first], chars[first, 1:]
        keys, first = np.unique(_hashes(grams), return_index=True)
        chances = np.vstack((self._interpolate(grams[first]), np.zeros((1, len(languages)), np.float32)))
        self.whole = Table(keys, chances, 0.0)

    def _interpolate(self, grams: np.ndarray) -> np.ndarray:
        chance = np.full((len(grams), len(self.languages)), 1 / ALPHABET)
        for size, (seen, rest) in enumerate(self.levels, 1):
            own = grams[:, ORDER - size :]
            chance = seen.find(own)[0] + rest.find(own[:, :-1])[0] * chance
        return np.log2(chance).astype(np.float32)

    def bits(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language spends on each word and its end, and the characters that makes."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        out, size = np.zeros((len(words), len(self.languages))), np.where(lengths > 0, lengths + 1, 0)
        every = np.flatnonzero(lengths)
        for low in range(0, len(every), WORDS):
            filled = every[low : low + WORDS]
            text = GAP + GAP.join(words.take(pa.array(filled)).to_pylist()) + " "
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            letter = codes != 32
            letter[1:] |= letter[:-1].copy()
            grams = np.lib.stride_tricks.sliding_window_view(codes, ORDER)[np.flatnonzero(letter) - ORDER + 1]
            found, known = self.whole.find(grams)
            if not known.all():
                found[~known] = self._interpolate(grams[~known])
            starts = np.cumsum(size[filled]) - size[filled]
            out[filled] = -np.add.reduceat(found.astype(np.float64), starts)
        return out, size

    def entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and its characters in words."""
        words = letters(texts)
        coded = words.flatten().dictionary_encode()
        bits, size = self.bits(coded.dictionary)
        codes, lengths = coded.indices.to_numpy(), pc.list_value_length(words).to_numpy()
        text = np.repeat(np.arange(len(texts)), lengths)
        chars = np.bincount(text, size[codes], len(texts))
        sums = [np.bincount(text, own[codes], len(texts)) for own in bits.T]
        return np.stack(sums, axis=1) / np.maximum(chars, 1)[:, None], chars


def letters(texts: pa.Array) -> pa.Array:
    """The lower-cased words of each text: its runs of letters.  NULL has none."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    return pc.split_pattern(pc.replace_substring_regex(lowered, r"[^\p{L}\p{M}]+", " "), " ")


@dataclass
class LanguageModel:
    """What ``fit`` learns.  A text is rejected above ``typical + spread * limit / sqrt(characters)`` bits."""

    models: CharacterModels
    typical: np.ndarray
    spread: np.ndarray
    limit: np.ndarray

    def strangeness(self, bits: np.ndarray, chars: np.ndarray, best: np.ndarray) -> np.ndarray:
        """How many spreads a text's bits per character lie above those typical of its language."""
        return (bits - self.typical[best]) / self.spread[best] * np.sqrt(np.minimum(chars, 400))


def _sample(known: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by the hash ``pick``, and whether each is ``held`` from learning.

    Half are held.  Every language has a row to learn from, and one that is held if it has two.
    """
    share, held = F.lit(0.0), F.col("pick") % 2 == 0
    ends = known.groupBy("lang").agg(F.count("*").alias("n"), F.min("pick").alias("low"), F.max("pick").alias("high"))
    for row in ends.collect():  # one row per language
        own = F.col("lang") == row["lang"]
        share = F.when(own, min(1.0, per_language / row["n"])).otherwise(share)
        if row["n"] <= per_language:
            held = F.when(own & F.col("pick").isin(row["low"], row["high"]), F.col("pick") != row["low"]).otherwise(held)
    return known.where(F.pmod("pick", F.lit(1 << 30)) < share * (1 << 30)).withColumn("held", held)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, 0, SCORED_BYTES):
        words = letters(part.column(0))
        lang = part.column(1).take(pc.list_parent_indices(words))
        table = pa.table({"word": words.flatten(), "lang": lang, "n": pa.array(np.ones(len(lang), np.int64))})
        counted = table.group_by(["word", "lang"]).aggregate([("n", "sum")]).rename_columns(["word", "lang", "n"])
        yield from counted.combine_chunks().to_batches()


def _discounts(grams: DataFrame, languages: list[str]) -> np.ndarray:
    """What Kneser-Ney smoothing takes off each count, by length of the n-grams and language.

    ``grams`` (``lang``, ``gram``, ``n``) must be all of them: rare ones decide.
    """
    parts, level = [], grams
    for size in range(ORDER, 0, -1):
        rare = [F.count_if(F.col("n") == k).alias(name) for k, name in ((1, "once"), (2, "twice"))]
        parts.append(level.groupBy("lang").agg(*rare).withColumn("size", F.lit(size)))
        level = level.groupBy("lang", F.substring("gram", 2, ORDER).alias("gram")).agg(F.count("*").alias("n"))
    out = np.zeros((ORDER, len(languages)))
    for row in reduce(DataFrame.union, parts).collect():  # one row per language and length
        share = row["once"] / max(row["once"] + 2 * row["twice"], 1)
        out[row["size"] - 1, languages.index(row["lang"])] = min(max(share, 0.1), 0.9)
    return out


def _set_limits(model: LanguageModel, held: pd.DataFrame, false_rejection: float) -> None:
    """Set what is typical of each language, and the limit of rejection, from held texts (``lang``, ``bits``, ``chars``).

    Medians and a quantile far from the end decide, so a few wrongly labelled
    texts move nothing.  Languages with few texts borrow the spread of all.
    """
    size = np.sqrt(np.minimum(held["chars"], 400))
    middle = held.groupby("lang")["bits"].median()
    above = (held["bits"] - held["lang"].map(middle)) * size
    pooled = above.abs().median() if len(held) else 0.0
    for i, name in enumerate(model.models.languages):
        own = above[held["lang"] == name].abs()
        model.typical[i] = middle.get(name, middle.max() if len(middle) else np.log2(ALPHABET))
        spread = (own.median() * len(own) if len(own) else 0) + pooled * BORROWED
        model.spread[i] = max(0.05, NORMAL * spread / (len(own) + BORROWED))
    known = pd.Series(model.spread, model.models.languages)
    usual = np.quantile(above / held["lang"].map(known), USUAL) if len(held) else 0.0
    model.limit[:] = max(usual, 2) * ((1 - USUAL) / false_rejection) ** TAIL


def fit(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2000,
    false_rejection: float = 0.001,
) -> LanguageModel | None:
    """Learn from texts with a language each; None if there are none.

    About ``per_language`` texts of each language are counted, and as many more
    set the limits of rejection, which aim at refusing a share ``false_rejection``
    of texts in known languages.  All n-grams of the counted texts are kept, so
    ``per_language`` and the number of languages bound the model's size.
    """
    pick = F.xxhash64(*labelled.columns).alias("pick")  # other columns tell copies of a text apart
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), pick)
    known = known.where("text is not null and lang is not null")
    scratch = Scratch(labelled.sparkSession)
    sample = scratch.save(_sample(known, 2 * per_language))
    words = sample.where("not held").select("text", "lang").mapInArrow(_word_counts, "word string, lang string, n long")
    words = words.where("word <> ''").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    starts = F.sequence(F.lit(1), F.length("word") + 1)
    spaced = F.concat(F.lit(GAP), "word", F.lit(" "))
    grams = words.select("lang", "n", F.explode(F.transform(starts, lambda i: F.substring(spaced, i, F.lit(ORDER)))).alias("gram"))
    grams = scratch.save(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rows = grams.toArrow().to_pydict()
    if not rows["gram"]:
        return None
    languages, own = np.unique(np.array(rows["lang"], object), return_inverse=True)
    chars = np.array(rows["gram"], f"U{ORDER}").view(np.uint32).reshape(-1, ORDER)
    models = CharacterModels(list(languages), own, chars, np.array(rows["n"]), _discounts(grams, list(languages)))
    model = LanguageModel(models, *np.ones((3, len(languages))))
    held = predict(sample.where("held").withColumn("doc_id", F.lit(0)), model, "text", "lang").where("lang = lang_pred")
    held = held.select("lang", "bits", "chars").toPandas()  # numbers only, of about per_language texts each
    _set_limits(model, held, false_rejection)
    return model


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text", *keep: str) -> DataFrame:
    """The language of every row of ``docs``, with its ``doc_id`` and the columns ``keep``.

    ``lang_pred`` is a learned language, or ``und`` for texts without letters
    (NULL and empty ones too) and without a model.  ``score`` is the language's
    share of the evidence, 0 to 1.  ``accepted`` is false for ``und`` and for
    texts stranger than the limit of their language.  ``bits`` per character and
    ``chars`` (letters and word ends) tell what it rests on.
    """
    names = ["doc_id", *keep]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as fit's sample allows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in text_parts(batches, 0, SCORED_BYTES):
            n = part.num_rows
            lang, score, accepted = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n, bool)
            lowest, chars = np.zeros(n), np.zeros(n)
            if own is not None:
                bits, chars = own.models.entropy(part.column(0))
                written = pc.match_substring_regex(part.column(0).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                best, some = bits.argmin(1), written & (chars > 0)  # accents alone are no text
                lowest = np.where(some, bits.min(1), 0)
                share = 1 / np.exp2(-(bits - bits.min(1)[:, None]) * np.minimum(chars, EVIDENCE)[:, None]).sum(1)
                lang[some], score[some] = np.array(own.models.languages, object)[best[some]], share[some]
                accepted = some & (own.strangeness(lowest, chars, best) <= own.limit[best])
            columns = [*part.columns[1:], *map(pa.array, (lang, score, accepted, lowest, chars.astype(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score", "accepted", "bits", "chars"])

    kinds = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in names]
    schema = ", ".join([*kinds, "lang_pred string, score double, accepted boolean, bits double, chars long"])
    return docs.select(text, *names).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by a checksum of its id: about one in four."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that their labels teach.

    Rows without a label get the language found in ``lang``; all other values are
    unchanged.  If no row has a label, nothing can be told and all stay.
    """
    model = fit(docs)
    if model is None:
        return docs
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_rest")
    kept = predict(docs.select("doc_id", "text", rest), model, "text", "text", "_rest").where("accepted")
    own = {c: F.col("text") if c == "text" else F.col("_rest")[c] for c in docs.columns}
    own["lang"] = F.coalesce(own["lang"], "lang_pred")
    return kept.select(*[value.alias(c) for c, value in own.items()])
