"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that ``1d10t`` and an ``idiot`` with Cyrillic letters
read alike.  An Aho-Corasick automaton then finds all terms of the lexicon in one
pass.  A term is the beginning of a word, so one entry covers its endings, or a
whole word.  Matches within an exception phrase don't count.

A term weighs the logarithm of how much more often toxic texts use it.  From the
sum over a text's matches goes the number that a toxic text of its length would
hold, so one match in a long text tells nothing.  The rest, with the share of
toxic texts, gives the chance that the text is toxic (a likelihood ratio of two
Poisson models).  Terms, weights and exceptions
are learned from labelled texts, or given as a ``Lexicon``.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm.scratch import Scratch
from screenlens.llm.tokens import text_parts

#: Digits and signs that stand for letters within a word.
DIGITS = str.maketrans("013457@$!|", "oieastasii")
#: Cyrillic and Greek letters, and the Latin ones they look like.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁαεικνορτυχ", "abekmhopctyxijsdaeikvoptux")
#: What only some texts hold: the others need no folding beyond lower case.
DISGUISED = (
    r"[a-z][0-9@$!|]+[a-z]|[0-9@$|][a-z]|[a-z][0-9@$|]|[a-z]\p{M}|[a-z][\p{Greek}\p{Cyrillic}]|[\p{Greek}\p{Cyrillic}][a-z]"
    r"|[\x{ad}\x{200b}-\x{200d}\x{2060}\x{ff21}-\x{ff5a}\x{1d400}-\x{1d7ff}]"
)
INVISIBLE = re.compile(r"[\u00ad\u200b-\u200d\u2060]")
WORD = re.compile(r"[^\W_]*(?:[@$|]+[^\W_]*|!+[^\W_]+)*")
LATIN = re.compile("[a-z]")
#: Bytes of text folded and searched together; a longer text goes alone.
SEARCHED_BYTES = 8_000_000
#: Letters of the shortest and longest beginning of a word that can be a term.
SHORTEST, LONGEST = 4, 12
#: Matches of one term that count in a text, per word of it: the rest is repetition.
MOST_OFTEN = 0.04
#: A term is so many times more frequent in toxic texts, at least.
LEAST_RATIO = 8


def fold_word(word: str) -> str:
    """A lower-case word with digits, signs and foreign letters read as the Latin letters they imitate.

    Numbers and words of other scripts stay: a word must have two Latin letters,
    or as many as other characters.
    """
    letters = len(LATIN.findall(word))
    if letters < 2 and 2 * letters < len(word):
        return word
    return word.translate(LOOKALIKES).translate(DIGITS)


def fold(texts: pa.Array) -> pa.Array:
    """Each text as its lower-case folded words, with a space before each and after the last.  NULL has none."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    disguised = pc.match_substring_regex(lowered, DISGUISED)
    if pc.any(disguised).as_py():
        plain = [
            WORD.sub(lambda m: fold_word(m[0]), INVISIBLE.sub("", unicodedata.normalize("NFKC", text).lower()))
            for text in lowered.filter(disguised).to_pylist()
        ]
        lowered = pc.replace_with_mask(lowered, disguised, pa.array(plain, lowered.type))
    spaced = pc.binary_join_element_wise("", lowered, "", " ")
    return pc.replace_substring_regex(spaced, r"[^\p{L}\p{M}]+", " ")


@dataclass
class Lexicon:
    """Terms with their weights, and phrases in which they are harmless; all are folded words.

    A term with a space at its end is a whole word, any other the beginning of
    one.  ``rate`` is how many more matches toxic texts hold per word than others,
    and ``share`` how many texts are toxic.
    """

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    rate: float = 0.02
    share: float = 0.1

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds terms, each with its weight, and exceptions, with None; None if there are no terms."""
        if not self.terms:
            return None
        out = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            out.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            out.add_word(f" {phrase} ", (len(phrase) + 2, None))
        out.make_automaton()
        return out

    def score(self, weight: float, words: int) -> float:
        """The chance that a text of so many words is toxic if its matches have this weight in all."""
        odds = math.log(self.share / (1 - self.share)) + weight - self.rate * words
        return 1 / (1 + math.exp(-min(max(odds, -50), 50)))


def matches(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, float]]:
    """First and last place and weight of each term in a folded text, outside exception phrases."""
    found: list[tuple[int, int, float]] = []
    harmless = (0, -1)
    for end, (size, weight) in automaton.iter(text):
        start = end - size + 1
        if weight is None:
            harmless = (min(start, harmless[0]) if start <= harmless[1] else start, end)
            while found and found[-1][0] >= start:
                found.pop()
        elif not (harmless[0] <= start and end <= harmless[1]):
            found.append((start, end, weight))
    return found


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folded texts with their label, number of words and a hash that copies, near ones too, nearly always share."""
    for part in text_parts(batches, 0, SEARCHED_BYTES):
        folded = fold(part.column(0))
        words = pc.split_pattern(pc.utf8_trim(folded, " "), " ")  # one empty word for a text without words
        lengths, coded = pc.list_value_length(words).to_numpy(), words.flatten().dictionary_encode()
        hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
        # The smallest hash of a text's three-word windows; windows that reach into the next text hardly matter.
        windows = hashes * np.uint64(31) + np.roll(hashes, -1) * np.uint64(1_000_003) + np.roll(hashes, -2)
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        copy = np.minimum.reduceat(windows, np.cumsum(lengths) - lengths).view(np.int64)
        yield pa.RecordBatch.from_arrays([folded, part.column(1), pa.array(lengths.astype(np.int64)), pa.array(copy)], ["text", "toxic", "words", "copy"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each possible term, and its matches in them, by label."""
    for part in text_parts(batches, 0, SEARCHED_BYTES):
        words = pc.split_pattern(pc.utf8_trim(part.column(0), " "), " ")
        lengths, toxic = pc.list_value_length(words).to_numpy(), part.column(1).to_numpy()
        coded = words.flatten().dictionary_encode()
        known = coded.dictionary
        pair = np.repeat(np.arange(len(words)), lengths) * len(known) + coded.indices.to_numpy()
        pair, times = np.unique(pair, return_counts=True)
        text, word = np.divmod(pair, max(1, len(known)))
        most = np.maximum(3, lengths * MOST_OFTEN)
        whole = pc.binary_join_element_wise(known, "", " ")
        for size in [*range(SHORTEST, LONGEST + 1), None]:
            terms = (whole if size is None else pc.utf8_slice_codeunits(known, 0, size)).dictionary_encode()
            fits = pc.utf8_length(known).to_numpy() >= (size or 2)
            own, count = terms.indices.to_numpy(), len(terms.dictionary)
            held, at = np.unique((text * count + own[word])[fits[word]], return_inverse=True)
            if not len(held):
                continue
            doc, term = np.divmod(held, count)
            hits = np.minimum(np.bincount(at, times[fits[word]]), most[doc])
            key, at = np.unique(term * 2 + toxic[doc], return_inverse=True)
            columns = [terms.dictionary.take(pa.array(key // 2)), pa.array(key % 2), pa.array(np.bincount(at)), pa.array(np.bincount(at, hits))]
            yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "texts", "hits"])


def _surprise(hits: Column, expected: Column) -> Column:
    return F.when(hits > 0, hits * F.log(hits / expected)).otherwise(0.0)


def choose_terms(counts: DataFrame, sizes: tuple[int, int], evidence: float, max_terms: int) -> dict[str, float]:
    """Terms and weights from ``_term_counts`` and the words of harmless and toxic texts.

    A term must be so much more frequent in toxic texts that a likelihood-ratio
    test (``evidence``) leaves no doubt.  Of terms that begin each other, the
    one with the most evidence stays.
    """
    both = counts.groupBy("term").agg(
        *[F.sum(F.when(F.col("toxic") == y, F.col(c)).otherwise(0)).cast("double").alias(f"{c}{y}") for c in ("texts", "hits") for y in (0, 1)]
    )
    share = sizes[1] / max(1, sum(sizes))
    total = F.col("hits0") + F.col("hits1")
    test = 2 * (_surprise(F.col("hits1"), total * share) + _surprise(F.col("hits0"), total * (1 - share)))
    ratio = F.col("hits1") / sizes[1] / ((F.col("hits0") + 0.5) / max(1, sizes[0]))
    # Matches in few texts are less independent than they look.
    sure = both.withColumns({"test": test * F.col("texts1") / F.col("hits1"), "weight": F.log(ratio)})
    sure = sure.where((F.col("texts1") >= 3) & (F.col("test") >= evidence) & (F.col("weight") >= math.log(LEAST_RATIO)))
    terms: dict[str, float] = {}
    begun: set[str] = set()  # all beginnings of chosen terms
    for row in sure.orderBy(F.desc("test"), F.desc(F.length("term")), "term").limit(20 * max_terms).collect():
        term = row["term"]
        if len(terms) < max_terms and term not in begun and not any(term[:k] in terms for k in range(1, len(term))):
            terms[term] = row["weight"]
            begun.update(term[:k] for k in range(1, len(term) + 1))
    return terms


def _phrases(lexicon: Lexicon):
    """A function that gives, for each text, every match with the word before and with the word after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            phrases, labels = [], []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = set()
                for start, _, _ in matches(automaton, text):
                    end = text.index(" ", start + 1)
                    before, after = text.rfind(" ", 0, start), text.find(" ", end + 1)
                    own.update(text[a + 1 : b] for a, b in ((before, end), (start, after)) if start > 0 <= b and a >= 0)
                phrases += own
                labels += [toxic] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(labels, pa.int32())], ["phrase", "toxic"])

    return run


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, text: str = "text", per_label: int = 6000, evidence: float = 20.0,
    max_terms: int = 5000, least_exceptions: int = 5,
) -> Lexicon:
    """Learn from ``docs`` with a label: ``labels`` has ``doc_id`` and ``toxic`` (1 or 0, others don't count).

    About ``per_label`` texts of each label are read, one of each group of
    copies.  Of several labels of a document, 1 counts.  Word pairs around a term that at least ``least_exceptions``
    harmless texts hold, and relatively more of them than of toxic ones, become exceptions.
    Without toxic or without harmless texts the lexicon is empty.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon(share=0.5 if not sizes else 0.999 if 1 in sizes else 0.001)
    share = F.when(F.col("toxic") == 1, min(1.0, per_label / sizes[1])).otherwise(min(1.0, per_label / sizes[0]))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")  # about 2 * per_label ids

    folded = rows.select("text", "toxic").mapInArrow(_folded, "text string, toxic int, words long, copy long")
    sample = Scratch(docs.sparkSession).save(folded.dropDuplicates(["copy", "toxic"]))
    length = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.sum("words").alias("n")).collect()}
    counts = sample.select("text", "toxic").mapInArrow(_term_counts, "term string, toxic long, texts long, hits double")
    terms = choose_terms(counts, (length[0], length[1]), evidence, max_terms)
    lexicon = Lexicon(terms, [], 0.0, sizes[1] / (sizes[0] + sizes[1]))
    if terms:
        pairs = sample.select("text", "toxic").mapInArrow(_phrases(lexicon), "phrase string, toxic int").groupBy("phrase")
        pairs = pairs.agg(F.count_if(F.col("toxic") == 0).alias("harmless"), F.count_if(F.col("toxic") == 1).alias("toxic"))
        common = pairs.where((F.col("harmless") >= least_exceptions) & (F.col("harmless") * length[1] > F.col("toxic") * length[0]))
        lexicon.exceptions = [row["phrase"] for row in common.orderBy(F.desc("harmless"), "phrase").limit(max_terms).collect()]
        held = find(sample, lexicon, "text", "toxic").groupBy("toxic").agg((F.sum("n_matches") / F.sum("n_words")).alias("rate"))
        rate = {row["toxic"]: row["rate"] for row in held.collect()}
        lexicon.rate = max(0.0, (rate[1] or 0) - (rate[0] or 0))
    return lexicon


def find(docs: DataFrame, lexicon: Lexicon, text: str = "text", *keep: str) -> DataFrame:
    """Matches in every row of ``docs``: ``n_words``, ``n_matches``, ``weight`` and ``score``, with its columns ``keep``.

    NULL and empty texts have no words and score the share of toxic texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for part in text_parts(batches, 0, SEARCHED_BYTES):
            folded = fold(part.column(0))
            words = pc.subtract(pc.count_substring(folded, " "), 1).to_numpy()
            found = [matches(automaton, t.as_py()) if automaton else [] for t in folded]
            weight = [math.fsum(m[2] for m in own) for own in found]
            score = [lexicon.score(w, int(n)) for w, n in zip(weight, words)]
            columns = [pa.array(words.astype(np.int64)), pa.array([len(own) for own in found], pa.int64()), pa.array(weight, pa.float64()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *columns], [*keep, "n_words", "n_matches", "weight", "score"])

    kinds = [f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep]
    schema = ", ".join([*kinds, "n_words long, n_matches long, weight double, score double"])
    return docs.select(text, *keep).mapInArrow(run, schema)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with a lexicon learned from labelled documents that aren't held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    lexicon = learn_lexicon(docs.where(~held_out), labels)
    found = find(docs, lexicon, "text", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "n_matches")
