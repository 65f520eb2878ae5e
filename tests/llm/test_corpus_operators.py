"""Small hand-made corpora against brute force, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import io
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from screenlens.llm import chat, html_text, language, mixing, neighbours, packing, quality, simhash, token_files, tokens, url_filter
from screenlens.llm.tokens import TokenEncoder, default_tokenizer

DOCS = "doc_id long, text string, lang string, source string, score double, n_words int"
WORDS = {"en": "the of and house river would thing water".split(), "de": "der und über straße nicht wasser häuser schön".split()}


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts, with NULL and empty ones, a repeated row, and columns named like results."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=20 * (1 + i % 9))), lang, f"s{i % 3 // 2}", 0.5, 1)
            for i in range(200) for lang in [("en", "de")[i % 2]]]
    rows += [(900, None, None, None, None, None), (901, "", "en", "s0", 1.0, 2), (902, "!!! 123", "de", "s0", 1.0, 2), rows[5]]
    return spark.createDataFrame(rows, DOCS).cache()


def empty(df):
    return df.where("false")


def ids_of(text, end):
    encoder = TokenEncoder(default_tokenizer())
    return np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_packing_places_every_token_once(docs):
    placed = packing.pack(docs, window=64).toPandas()
    texts = {row.doc_id: row.text for row in docs.collect()}
    for doc_id, own in placed[placed.doc_id != 5].groupby("doc_id"):
        ids, own = ids_of(texts[doc_id], 1), own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in placed.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert packing.pack(empty(docs)).count() == 0


def test_ids_equal_the_librarys(docs):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_file(default_tokenizer()), TokenEncoder(default_tokenizer())
    parts = ["a", "the", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\x0b", "\x85", "é", "'s", "12", "!!", "<|endoftext|>", "汉字", " b"]
    rng = random.Random(1)  # made-up texts of odd white space and a special token's string
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)] + [None, ""]
    ids, ends = encoder.encode(pa.array(texts), 1)
    for text, low, high in zip(texts, ends, ends[1:]):
        assert ids[low:high].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_encoder_remembers_a_bounded_number_of_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 200_000)
    encoder, rng = TokenEncoder(default_tokenizer()), random.Random(2)
    for i in range(20):  # made-up tables, code and texts without spaces
        texts = ["".join(rng.choices(["ab  ", "x\t", "汉", f"{i}q "], k=4000)) for _ in range(10)] + ["汉字" * 20_000]
        encoder.encode(pa.array(texts), 1)
        assert encoder.known.nbytes + encoder.ids.nbytes < 400_000


def test_least_squares_meets_its_conditions():
    rng = np.random.default_rng(1)
    a, b = rng.random((8, 20)), rng.random(8) * 5
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-5 and np.abs(slope[x > 0]).max() < 1e-5


def test_token_files_round_trip(docs, spark, tmp_path):
    files = spark.createDataFrame(token_files.write_token_files(docs, str(tmp_path)).toPandas())
    found = token_files.read_token_files(files).toPandas().sort_values("start")
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert found.start.tolist() == [0, *found.n_tokens.cumsum()[:-1]] and found.doc_id.is_monotonic_increasing
    assert all(bytes(row.ids) == ids_of(texts[row.doc_id], 2).tobytes() for row in found.itertuples())


def test_token_file_reads_any_range(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    stream, ids = io.BytesIO(), np.arange(1234, dtype="<u4") * 70_001
    writer = token_files.TokenFileWriter(stream)
    for low in range(0, 1234, 77):
        part = ids[low : low + 77]
        writer.add(np.array([low]), np.array([False]), part, np.array([len(part)]))
    assert writer.close() == 17
    reader = token_files.TokenFileReader(pa.PythonFile(io.BytesIO(stream.getvalue()), "r"))
    assert all((reader.ids(a, b) == ids[a:b]).all() for a, b in [(0, 1234), (99, 101), (500, 500), (1233, 1234)])


def test_languages_of_unseen_texts(docs, spark):
    model = language.fit(docs)
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] and 0 <= found[i].score <= 1 for i in range(200))
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (900, 901, 902))
    assert language.fit(empty(docs)) is None
    assert language.keep_known_languages(docs).columns == docs.columns


def test_texts_in_unlearned_languages_are_rejected(docs, spark):
    strange = "zxqv wkpj qqyk vuxz jfpq xozk"
    # Invented labels: two texts of no language pass for English, and a third language has only six texts.
    junk = [(1000 + i, strange * 20, "en", "s0", 0.5, 1) for i in range(2)]
    rare = [(1010 + i, "kala vesi talo joki " * (5 + i), "fi", "s0", 0.5, 1) for i in range(6)]
    model = language.fit(docs.union(spark.createDataFrame(junk + rare, DOCS)))
    assert model.models.languages == ["de", "en", "fi"] and np.isfinite(model.limit).all()
    unknown = spark.createDataFrame([(1, "mbwç hñgâ ycîy gÿpû " * 20), (2, "привет большой мир " * 20)], "doc_id long, text string")
    assert not any(r.accepted for r in language.predict(unknown, model).collect())
    known = language.predict(docs.where("doc_id < 200").union(spark.createDataFrame(rare, DOCS)), model)
    assert all(r.accepted for r in known.collect())


def test_small_languages_are_learned_beside_large_ones(docs, spark):
    rare = [(1000 + i, f"kala vesi talo joki {word}", "fi", "s0", 0.5, 1) for i, word in enumerate(["maa", "puu", "tie", "suo"])]
    rare = spark.createDataFrame(rare, DOCS)  # invented: each n-gram is seen a few times, those of English hundreds
    model = language.fit(docs.where("lang = 'en'").union(rare))
    assert {r.lang_pred for r in language.predict(rare, model).collect()} == {"fi"}


def test_rows_without_a_label_get_the_language_found(docs, spark):
    unlabelled = spark.createDataFrame([(2000, " ".join(WORDS["de"] * 9), None, "s0", 0.5, 1), (2001, "\u0301 \u0308\u0301", None, "s0", 0.5, 1)], DOCS)
    kept = language.keep_known_languages(docs.where("doc_id < 100").union(unlabelled)).where("doc_id >= 2000").collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(2000, "de")]  # accents alone are no text


def test_text_measures_equal_a_plain_count():
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "b ", "é ", "\n", "\t", "##", "a b c ", " "], k=rng.randrange(60))) for _ in range(300)]
    found = quality.measure_texts(pa.array([*texts, None, ""]))
    for i, text in enumerate(texts):
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) for k in range(3) if windows[tuple(words[j : j + 3])] > 1}
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        expected = len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(covered)
        assert tuple(found[name][i] for name in quality.COUNTS[:5]) == expected


def test_cutoffs_keep_their_promise():
    exact = sum(np.prod([(40 - j) / (j + 1) for j in range(k)]) * 0.1**k * 0.9 ** (40 - k) for k in range(3))
    assert quality.binomial_tail(2, 40, 0.1) == pytest.approx(exact)
    good, bad = np.zeros(1001, int), np.zeros(1001, int)
    good[0], good[900], bad[400] = 990, 10, 100
    assert 0 < quality.choose_cutoff(good, bad, 0.05, 0.001) < 400
    assert quality.choose_cutoff(good // 100, bad, 0.05, 0.001) is None  # too few labels to promise anything


@pytest.mark.parametrize("good", [290, 310])
def test_rare_bad_documents_are_learned_from_all_strata(spark, good):
    # Invented measures: "xx" has no bad document of its own.
    rows = [("en", 1, 0, 400), ("en", 0, 400, 80), ("xx", 1, 0, good)]
    rows = [(lang, own, symbols) for lang, own, symbols, n in rows for _ in range(n)]
    table = spark.createDataFrame(rows, "lang string, quality int, n_symbols long")
    zero = {name: F.lit(0).cast("long") for name in quality.COUNTS if name != "n_symbols"}
    table = table.withColumns({**zero, "word_chars": F.lit(1000), "n_words": F.lit(100), "n_lines": F.lit(1)})
    assert set(quality.learn_cutoffs(table)) == {("en", "symbols"), ("xx", "symbols")}


def test_cutoffs_need_proof_in_their_own_stratum(spark):
    # Invented measures: all good documents of the small stratum "xx" have symbols, as only bad ones have elsewhere.
    sizes = [("en", 1, 0, 250), ("en", 0, 400, 60), ("de", 1, 0, 250), ("de", 0, 400, 60), ("xx", 1, 400, 6), (None, 1, 400, 2)]
    rows = [(lang, good, symbols) for lang, good, symbols, n in sizes for _ in range(n)]
    table = spark.createDataFrame(rows, "lang string, quality int, n_symbols long")
    zero = {name: F.lit(0).cast("long") for name in quality.COUNTS if name != "n_symbols"}
    table = table.withColumns({**zero, "word_chars": F.lit(1000), "n_words": F.lit(100), "n_lines": F.lit(1)})
    cutoffs = quality.learn_cutoffs(table)
    assert set(cutoffs) == {("en", "symbols"), ("de", "symbols")}
    kept = table.where(quality.passes(cutoffs)).groupBy("lang", "quality").count().collect()
    assert {tuple(r) for r in kept} == {("en", 1, 250), ("de", 1, 250), ("xx", 1, 6), (None, 1, 2)}


def test_quality_keeps_columns_and_handles_empty_tables(docs, spark):
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(900, None)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id >= 900").count() == 0
    assert quality.judge(empty(docs), empty(labels)).count() == 0


def test_near_duplicates_equal_all_pairs(docs):
    found = simhash.near_duplicates(docs).toPandas()
    prints = {row.doc_id: simhash.fingerprint(row.text) for row in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        low = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if low == group:
            break
        group = low
    assert dict(zip(found.doc_id, found.component_id)) == group and len(found) == docs.count()


def test_planted_fingerprints_link_as_in_all_pairs(spark):
    rng = random.Random(11)
    seeds = [rng.getrandbits(64) for _ in range(150)]
    near = [seed ^ sum(1 << b for b in rng.sample(range(64), flips)) for seed in seeds for flips in range(1, 8)]
    prints = list(dict.fromkeys([0, *seeds, *near]))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 4)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    sets = [{}, {}]
    for p, (s,) in zip(prints, signed):
        sets[0].setdefault(group[p], set()).add(s)
        sets[1].setdefault(found.get(s, s), set()).add(s)
    assert sorted(map(sorted, sets[0].values())) == sorted(map(sorted, sets[1].values()))


def test_different_texts_with_one_id_both_stay(docs, spark):
    texts = [" ".join(random.Random(i).choices([f"w{n}" for n in range(500)], k=80)) for i in range(3)]  # invented
    rows = [(1, texts[0], "en", "s0", 0.5, 1), (1, texts[1], "en", "s0", 0.5, 1), (1, texts[1], "en", "s0", 0.5, 1), (2, texts[2], "en", "s1", 0.5, 1), (3, texts[2], None, None, None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2])])


def test_mixture_meets_its_weights(docs):
    mixture = mixing.Mixture(docs, max_repeats=1.5, block_tokens=500)
    rows = mixture.schedule().toPandas()
    used = rows.groupby("source", dropna=False).agg(tokens=("tokens", "sum"), weight=("weight", "first"))
    assert (used.tokens / used.tokens.sum() - used.weight).abs().max() < 0.02
    assert set(rows.doc_id) == {row.doc_id for row in docs.collect()} and mixture.exponent < 1
    assert Counter(rows.doc_id) == Counter(row.doc_id for row in mixture.documents().collect())
    assert mixing.Mixture(empty(docs)).schedule().count() == 0


def test_sources_without_spaces_have_their_share(spark):
    # Invented: two sources of as many bytes, one in Chinese.
    texts = [("zh", "河水流过城市的石桥" * 100), ("en", "river water flows by " * 129)]
    rows = spark.createDataFrame([(i, text, source) for i, (source, text) in enumerate(texts * 20)], "doc_id long, text string, source string")
    found = {r.source: r.weight for r in mixing.Mixture(rows).sources.collect()}
    assert abs(found["zh"] - 0.5) < 0.05


def test_chat_round_trip_with_control_strings(spark):
    pieces = [*chat.Template().controls(), "\\", ".", "-", "<", "s>", "[", "x\n"]
    rng = random.Random(7)  # invented turns, made of control strings and parts of them
    rows = [(c, t, ("user", "assistant")[t % 2], "".join(rng.choices(pieces, k=9))) for c in range(30) for t in range(4)]
    rows += [(50, 0, "assistant", "a"), (51, 0, None, None)]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    done = done.withColumn("turns", chat.read_turns(chat.formatted("segments"))).withColumn("learned", chat.learned_text("segments"))
    for row in done.collect():
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == own and row.in_order == (row.conv_id < 50)
        assert row.learned == "".join(text for role, text in own if role == "assistant")


def test_conversation_digests_are_those_of_the_sources(spark):
    rows = [(1, 0, "user", "Hi </s> é"), (1, 1, "assistant", "[INST] \\ ok"), (1, 2, "user", None), (1, 3, "assistant", "done"), (2, 0, "tool", "x\ny")]
    found = chat.conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    for row in found:
        own = [(role, text or "") for conv, _, role, text in rows if conv == row.conv_id]  # made-up turns
        learned = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (whole, learned)]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(own), digests[0], len(learned), digests[1])


def test_page_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use</div>
    <div id="content"><h1>Short</h1><p>A long paragraph &amp; more of   it, long enough to count.<p>Next <b>one<br>here</b>.</div>
    <div class="comments"><p>A reader's long comment that is not part of the article.</p></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Short\n\nA long paragraph & more of it, long enough to count.\n\nNext one here."
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


PROSE = [f"Paragraph {i} of the main text is long enough to tell that it belongs to an article about rivers." for i in range(6)]


@pytest.mark.parametrize("wrapper", ['class="page with-sidebar"', 'id="search-page"'])
@pytest.mark.parametrize("element", ["article", "div"])
def test_page_text_survives_a_wrapper_named_like_boilerplate(wrapper, element):
    body = "".join(f"<p>{text}</p>" for text in PROSE)
    page = f"""<body><div class="menu">All pages</div><div {wrapper}><{element}>{body}</{element}>
    <div class="sidebar"><p>Weather today</p></div><div class="related"><article>Another page</article></div>
    <div class="comments"><p>{"A reader wrote a very long comment. " * 40}</p></div></div></body>"""
    assert html_text.main_text(page) == "\n\n".join(PROSE)


def test_page_text_is_chosen_within_and_outside_articles():
    body, links = "".join(f"<p>{text}</p>" for text in PROSE), "".join(f'<li> <a href="/{i}">Other page {i}</a></li>' for i in range(6))
    short = "".join(f"<p><b>Buy</b> <i>now</i> {i}</p>" for i in range(8))
    assert html_text.main_text(f"<article>{body}<ul>{links}</ul><div>{short}</div></article>") == "\n\n".join(PROSE)
    teaser = f"<article><p>Read more</p></article><div>{body}</div>"
    assert html_text.main_text(teaser).endswith("\n\n".join(PROSE))


def test_page_text_keeps_all_parts_of_an_article():
    sources = '<ul><li><a href="https://rivers.example/1">Levels of 2020</a></li><li><a href="https://rivers.example/2">Atlas</a></li></ul>'
    table = "<table><tr><td>Length</td><td>120 km</td></tr><tr><td><b>5</b></td><td>7</td></tr></table>"
    body = "".join(f"<p>{text}</p>" for text in PROSE)
    page = f"<article><section><h2>In short</h2><p>A river.</p></section><section>{body}</section>{table}<section><h2>Sources</h2>{sources}</section></article>"
    whole = ["In short", "A river.", *PROSE, "Length", "120 km", "5", "7", "Sources", "Levels of 2020", "Atlas"]
    assert html_text.main_text(page) == "\n\n".join(whole)


def test_page_text_survives_odd_markup():
    for mark in ("<![foo[x]]>", "<![if IE]>", "<![CDATA[a]]>", "<!DOCTYPE x [<!y>", "<!->", "<?x", "</>", "&#xffffffff;", "<![", "<!--"):
        assert html_text.main_text(f"<p>{PROSE[0]}</p>{mark}").startswith(PROSE[0])
        assert mark in ("<?x", "<![", "<!--") or html_text.main_text(f"{mark}<p>{PROSE[0]}</p>").endswith(PROSE[0])
    start = time.process_time()
    for element in ('<div class="ad box">', "<li>", "<b>", '<p class="x">'):
        assert html_text.main_text(f"<p>{PROSE[0]}</p>" + f"{element}x</u>" * 50_000)
    assert time.process_time() - start < 20  # a second each; minutes if time grew with the square of the depth


def test_blocked_pages_take_their_aliases_along(spark):
    pages = spark.createDataFrame([
        (1, "http://a.com/x", '<link rel="canonical" href="https://b.net/y">'), (2, "https://B.net/y#top", ""),
        (3, "http://c.com/", "<meta http-equiv='refresh' content='0; url=/z?a=1&amp;b=2'>"), (4, "http://c.com/z?a=1&b=2", None),
        (5, None, None), (6, "https://www.example.net/en/", ""),
    ], "page_id int, url string, html string")
    found = url_filter.judge_urls(pages, url_filter.page_links(pages)).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        1: (None, "block"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"),
        6: ("example.net/en/", "allow"),
    }


def test_relative_links_start_from_the_page(spark):
    base = "http://a.com/x/y.html?q=1"
    cases = {
        "next.html": "/x/next.html", "?p=2": "/x/y.html?p=2", "./z": "/x/z", "../z?u=http://b.com/../c": "/z?u=http://b.com/../c",
        "../../../z/.": "/z/", "/r/./s/../t": "/r/t", "..": "/", "#top": "/x/y.html?q=1", "a/b/../c": "/x/a/c", ".hidden/..x": "/x/.hidden/..x",
    }
    whole = {"//b.com/u/../v": "http://b.com/v", "https://b.com/v?w": "http://b.com/v?w", "mailto:me": None}
    expected = {**{k: f"http://a.com{v}" for k, v in cases.items()}, **whole}
    pages = spark.createDataFrame([(base, f'<link rel="canonical" href="{target}">') for target in expected], "url string, html string")
    found = url_filter.page_links(pages).select(url_filter.address_of(F.col("target"))).collect()
    assert [r[0] for r in found] == list(expected.values())


def test_links_in_comments_and_scripts_count_for_nothing(spark):
    link = '<link rel="canonical" href="http://b.net/y">'
    pages = [(1, "http://a.com/1", f"<!-- {link} -->"), (2, "http://a.com/2", f"<script>var x = '{link}'</script>"), (3, "http://a.com/3", f"<!-- {link}"), (4, "http://a.com/4", f"<!-- x -->{link}")]
    pages = spark.createDataFrame([(*p, True) for p in pages], "page_id int, url string, html string, shared boolean")
    found = url_filter.judge_urls(pages, url_filter.page_links(pages))
    assert {r.page_id: (r.verdict, r.shared) for r in found.collect()} == {1: ("allow", True), 2: ("allow", True), 3: ("allow", True), 4: ("block", True)}


def test_tied_neighbours_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(300, 8)).tolist(), *[[1.0] * 8] * 1500]
    rows = [*enumerate(vectors), (5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(table, F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    assert found[found.query_id == 1000].vec_id.tolist() == [300, 301, 302, 303, 304]
    assert found.query_id.nunique() == 18 and (found.groupby("query_id").size() == 5).all()
    assert neighbours.search(empty(table), F.lit(True)).count() == 0


@pytest.mark.parametrize("copies", [0, 6000])
def test_neighbour_search_recalls_what_brute_force_finds(spark, copies):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = centres[rng.integers(60, size=6000)] + 0.4 * rng.normal(size=(6000, 16))
    vectors = np.concatenate((vectors, np.ones((copies, 16))))
    short = rng.normal(size=(40, 3))  # another length, searched by itself
    rows = [*enumerate(vectors.tolist()), *((100_000 + i, v) for i, v in enumerate(short.tolist()))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = F.col("vec_id") % 20 == 0
    found = neighbours.search(table, asked).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = total = 0
    for values, first in ((vectors[:6000], 0), (short, 100_000)):
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        for i in range(0, len(values), 20):
            near = unit @ unit[i]
            near[i] = -2
            hits += len(found[first + i] & set((first + np.argsort(-near)[:5]).tolist()))
            total += 5
    assert hits / total >= 0.9
