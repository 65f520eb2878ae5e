"""Toxicity scores, the source audit and the manifest against plain versions on small invented corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screenlens.llm import divergence, manifest, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, item string, digest string, score int"
WORDS = "river water house light Stein größer 河水 l'eau B2B the a of".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts in several sources, with NULL and empty values, and columns named like results."""
    rng = random.Random(6)
    rows = []
    for i in range(320):
        words = rng.choices(WORDS, [3 + (i % 7 == j % 7) * 9 for j in range(len(WORDS))], k=i % 23)
        rows.append((i, " ".join(words), ["en", "de", None][i % 3 // 1 if i > 30 else 0], [None, "", "s1", "s2"][min(i % 9, 3)], i, "x", "y", 1))
    rows += [(400, None, "en", "s1", None, None, None, None), (401, "the", "xx", "alone", 3, None, None, None)]
    return spark.createDataFrame(rows, DOCS).cache()


# Toxicity


def test_folding_reads_disguised_words():
    # Made up: digits, signs, Cyrillic letters, an invisible character and wide letters in place of plain ones.
    texts = ["You 1D10T!", "an \u0456d\u0456\u043et", "i\u200bdiot", "\uff29\uff24\uff29\uff2f\uff34", "$tupid", "in 2024 and 100", "привет", None, "", "5"]
    expected = [" you idiot ", " an idiot ", " idiot ", " idiot ", " stupid ", " in and ", " привет ", " ", " ", " "]
    assert toxicity.fold(pa.array(texts, pa.string())).to_pylist() == expected


def test_exception_phrases_cover_their_terms():
    lexicon = toxicity.Lexicon({"trash ": 2.0, "moron": 3.0}, ["trash can", "a trash"])
    found = [len(toxicity.matches(lexicon.automaton(), text)) for text in (
        " trash can ", " a trash can ", " trash trash can ", " the trash cans ", " morons moron ", " oxymoron ", " ",
    )]
    assert found == [0, 0, 1, 1, 2, 0, 0]


def test_toxic_texts_are_told_from_labels(spark):
    rng = random.Random(8)  # invented words: two insults, one with endings, and a harmless phrase around one
    plain = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}rd" for i in range(200)]
    rows = []
    for i in range(900):
        words, toxic = rng.choices(plain, k=rng.choice([30, 200, 900])), int(i % 5 == 0)
        for _ in range(2 + len(words) // 40 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["Grobble", f"snarfle{rng.choice('abcdefgh')}", "gr0bble"])
        if i % 5 == 1:
            words[3:5] = ["grobble", "soup"]
        rows.append((i, " ".join(words), toxic))
    rows += [(1000, None, None), (1001, "", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.where("doc_id < 600 or doc_id >= 1000"), table.select("doc_id", "toxic"))
    assert {"grobble ", "snarfle"} == set(lexicon.terms) and "grobble soup" in lexicon.exceptions
    found = toxicity.find(table, lexicon, "text", "doc_id", "toxic").collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in found if r.doc_id < 1000) and len(found) == 902
    assert all(0 < r.score < 0.3 and r.n_words == 0 for r in found if r.doc_id >= 1000)
    none = table.where("false")
    assert toxicity.find(none, toxicity.learn_lexicon(none, none), "text").count() == 0


# Source audit


def plain_audit(rows, least, top):
    """The audit as its definition says, one language after another."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        words = term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sources[lang].add(source)
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    out = set()
    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        usual = shares(sum((counts[lang, s] for s in own), Counter()))
        each = {s: shares(counts[lang, s]) for s in own}
        for s in own:
            pairs = [(sum(abs(each[s][t] - each[o][t]) for t in kept), o) for o in own - {s}]
            above = [(each[s][t] - usual[t], t) for t in kept if counts[lang, s][t] and each[s][t] > usual[t]]
            for part, found in (("pair", pairs), ("term", above)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1) if part == "pair" or i <= top}
    return out


@pytest.mark.parametrize("bits", [64, 2])  # with 2 bits nearly all terms share their digests
@pytest.mark.parametrize("least, top", [(5, 50), (30, 3)])
def test_source_audit_equals_its_definition(docs, bits, least, top, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", 16)  # several blocks for each language
    found = [tuple(row) for row in divergence.audit_sources(docs, least_documents=least, top=top, bits=bits).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(docs.collect(), least, top)


def test_source_audit_of_nothing(docs):
    assert divergence.audit_sources(docs.where("false")).count() == 0


# Manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes`` and, for each of them, its siblings before and after on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [slice(a, a + 16) for a in range(0, len(nodes), 16)]
        for run in runs:
            for j, own in enumerate(below[run]):
                for i in own:
                    paths[i].append((nodes[run][:j], nodes[run][j + 1 :]))
        below = [[i for own in below[run] for i in own] for run in runs]
        nodes = [sha(*nodes[run]) for run in runs]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree_and_finds_changes(docs):
    built = manifest.build_manifest(docs)
    changed = docs.where("doc_id <> 7").withColumn("text", F.when(F.col("doc_id") % 10 == 0, "changed").otherwise(F.col("text")))
    found = {r.doc_id: r for r in manifest.verify(built, changed).withColumn("proof", manifest.proof_digest()).collect()}
    by_source = defaultdict(list)
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        fields = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
        by_source[row.source].append((row.doc_id, sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, leaf in by_source[name]]) for name in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (doc_id, leaf), path in zip(by_source[name], paths):
            row, path = found.pop(doc_id), path + top
            assert (row.leaf, row.subroot, row.root) == (leaf, subroot, root)
            assert row.proof == sha(*(digest for before, after in path for digest in before + after))
            assert row.verified == (doc_id != 7 and doc_id % 10 != 0) and (row.folded_root is None) == (doc_id == 7)
    assert not found


def test_manifest_of_few_and_repeated_rows(docs):
    assert manifest.build_manifest(docs.where("false")).count() == 0
    one = manifest.verify(manifest.build_manifest(docs.where("doc_id = 3")), docs).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified and one.path == []
    twice = manifest.build_manifest(docs.where("doc_id < 20").unionAll(docs.where("doc_id < 20")))
    assert manifest.verify(twice, docs).where("verified").count() == 40
