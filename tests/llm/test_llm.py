"""The training-text operators against brute force, round trips and held-out labels, on small rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tardy.llm import components, fingerprints, hamming, jobs, licences, mixture, page_text, passages, quality, simhash, warc
from tardy.llm import sentencepiece_wfst as spm

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: repeats, near copies, odd white space, empty and null ones, and a very long one.
BASE = " ".join(f"w{i}" for i in range(60))
TEXTS = [BASE, BASE, BASE + " end", "x " + BASE, BASE.replace("w30", "z"), None, "", " \t\n", "one", "ONE", "a\x0bb c  d\n",
         "é ß 日本 " * 9, "w " * 200, " ".join(f"v{i % 977}" for i in range(40_000))]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators also use, and one row repeated."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 7, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, shard int, fingerprint string")


def same_rows(df, n=len(TEXTS) + 1):
    assert df.count() == n
    return df


def test_repeated_passages_equal_brute_force(spark, docs):
    random.seed(3)
    small = [(i, " ".join(random.choice("ab") for _ in range(random.randint(0, 14)))) for i in range(60)]
    for frame, window, options in ((docs, 35, {}), (spark.createDataFrame(small, "doc_id long, text string"), 5, {"phrase": 2, "shard_bytes": 200})):
        rows = [(r.doc_id, WORD.findall(r.text or "")) for r in frame.collect()]
        count = Counter(tuple(w[i:i + window]) for _, w in rows for i in range(len(w) - window + 1))
        want = []
        for key, w in rows:
            gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
            want.append((key, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
        got = passages.remove_repeats(frame, window=window, **options)
        assert got.columns == [*frame.columns, "n_words", "n_removed"]
        assert sorted(want) == sorted((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got.collect())


def test_passages_leave_other_text_as_it_was(docs):
    got = {r.doc_id: r.text for r in passages.remove_repeats(docs).collect()}
    assert got[5] is None and got[10] == TEXTS[10] and got[7] == TEXTS[7]


def simhash_by_bits(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_equal_brute_force(docs):
    groups = same_rows(simhash.near_duplicates(docs))
    fp = {i: simhash_by_bits(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in fp}
    for _ in fp:
        for a in fp:
            root[a] = min(root[b] for b in fp if (fp[a] ^ fp[b]).bit_count() <= 2)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups.collect()} == {(i, fp[i], root[i]) for i in fp}
    assert {r.doc_id for r in simhash.one_per_group(docs).collect()} == set(root.values())


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("crowded", [1, 256])
def test_links_join_all_near_fingerprints(spark, max_bits, crowded):
    random.seed(max_bits)
    base = [random.getrandbits(64) for _ in range(6)]
    values = {b ^ sum(1 << random.randrange(64) for _ in range(random.randrange(4))) % 2**64 for b in base for _ in range(40)}
    frame = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    roots = {r.node % 2**64: r.root for r in components.connected(simhash.fingerprint_links(frame, max_bits, crowded)).collect()}
    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= max_bits:
                assert roots[a] == roots[b]
    groups = {}
    for v, r in roots.items():
        groups.setdefault(r, []).append(v)
    for group in groups.values():  # nothing is joined without a chain of links
        seen, todo = set(), [group[0]]
        while todo:
            seen.add(a := todo.pop())
            todo += [b for b in group if b not in seen and (a ^ b).bit_count() <= max_bits]
        assert seen == set(group)


def test_components_of_chain_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    got = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def model():
    return spm.read_model(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model"))


def test_tokens_equal_the_library_and_decode_to_the_text(docs, model):
    library = spm.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in same_rows(spm.encoded(docs, model, restored_col="restored")).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i].ids == (None if t is None else library.encode(t)) and got[i].restored == (None if t is None else True)
    decoded = {r.doc_id: r.decoded for r in spm.decoded(spm.encoded(docs, model), model).collect()}
    assert decoded == dict(enumerate(TEXTS))
    random.seed(1)
    parts = [" ", "  ", "\n", "ing", "the", "é", "😀", "Q", "1", "<s>", "<0x0A>", "▁", "\x00", "日"]
    known = spm.transducer(model)
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randrange(12)))
        assert np.frombuffer(known.encode(text), "<i4").tolist() == library.encode(text)


def test_unigram_path_has_the_best_score():
    # A made-up model of five pieces, without byte pieces.
    proto = spm.model_format.ModelProto()
    for piece, score, kind in (("<unk>", 0, 2), ("▁", -2, 1), ("a", -3, 1), ("b", -3, 1), ("ab", -4, 1), ("▁a", -6, 1)):
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    raw = proto.SerializeToString()
    for text in ("ab", "aab b", "abc", "", "a"):
        assert np.frombuffer(spm.Transducer(raw).encode(text), "<i4").tolist() == spm.SentencePieceProcessor(model_proto=raw).encode(text)


def test_budgets_go_to_siblings_before_other_branches(spark):
    leaves = [("a", "x", "1", 100), ("a", "x", "2", 1000), ("a", "y", "1", 10), ("b", "x", "1", 5000), ("b", None, "1", 5000), (None, "x", "1", 0)]
    frame = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    got = {(r.domain, r.lang, r.source): r.budget for r in mixture.leaf_budgets(frame, budget=1200, max_epochs=2, smoothing=0).collect()}
    # Each branch gets 600: y can use 20 of its 300, x the rest; source 1 can use 200, source 2 the rest.
    assert got[("a", "y", "1")] == 20 and got[("a", "x", "1")] == 200 and got[("a", "x", "2")] == pytest.approx(380)
    assert got[("b", "x", "1")] == got[("b", None, "1")] == pytest.approx(300)
    every = mixture.leaf_budgets(frame, budget=10**9, max_epochs=2).collect()
    assert all(r.budget == 2 * r.tokens for r in every)
    weights = {"domain": spark.createDataFrame([("a", 3.0), ("b", 1.0)], "domain string, weight double")}
    got = mixture.leaf_budgets(frame, budget=800, max_epochs=2, weights=weights).groupBy("domain").sum("budget").collect()
    assert {r.domain: round(r[1]) for r in got} == {"a": 600, "b": 200, None: 0}


def test_mixture_fills_every_leaf_and_repeats_whole_passes(spark):
    rows = [(i, "w " * (1 + i % 7), "d", "en", "s1" if i % 3 else "s2") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    got = mixture.mixed(frame, budget=1500, smoothing=0).collect()
    words = Counter()
    for r in got:
        words[r.source] += len(r.text.split())
    assert all(750 <= n < 750 + 7 for n in words.values())
    assert {r.doc_id for r in got if r.source == "s2" and r.epoch == 1} == set(range(0, 300, 3))
    assert sorted(got) == sorted(mixture.mixed(frame.repartition(5), budget=1500, smoothing=0).collect())


def test_quality_scores_hold_on_unseen_labels(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.score_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = scores.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()
    kept = {r.quality: r.kept for r in seen}
    assert kept[1] > 0.98 and kept[0] < 0.15
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.quality_score for r in same_rows(quality.scored(docs, none)).collect()} == {0.5}


@pytest.mark.parametrize("sample_rows", [40, 6000])
def test_quality_scores_keep_the_class_shares_of_all_labels(spark, sample_rows):
    # Made-up texts that tell nothing of their labels, nine good ones for each bad one.
    frame = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("the same words in every text").alias("text"))
    labels = frame.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    scores = quality.scored(frame, quality.fit(frame, labels, sample_rows=sample_rows))
    assert scores.agg(F.avg("quality_score")).first()[0] == pytest.approx(0.9, abs=0.01)


def shingles(text):
    w = WORD.findall(text or "")
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_fingerprints_estimate_likeness_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    frame = spark.createDataFrame([(a, b), (a, a), (None, ""), ("x y", "x  y\n")], "a string, b string")
    fa, fb = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    rows = frame.select(fingerprints.resemblance(fa, fb).alias("r"), fingerprints.containment(fa, fb).alias("c"),
                        fingerprints.distinct_shingles(fa).alias("n"), fa.alias("fa"), fb.alias("fb")).collect()
    exact = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert abs(rows[0].r - exact) < 0.15 and abs(rows[0].c - 0.5) < 0.2 and abs(rows[0].n - 1996) < 600
    assert [r.r for r in rows[1:]] == [1.0, 1.0, 1.0] and rows[2].fa == [] and rows[3].fa == rows[3].fb
    parts = spark.createDataFrame([("k", rows[0].fa), ("k", rows[0].fb), (None, rows[3].fa)], "k string, fingerprint array<long>")
    merged = {r.k: r.fingerprint for r in fingerprints.merge_all(parts, ["k"]).collect()}
    assert merged["k"] == sorted({*rows[0].fa, *rows[0].fb})[:fingerprints.SIZE] and merged[None] == rows[3].fa


def test_archives_hold_every_payload_once(spark, tmp_path):
    # Made-up pages: equal bodies, a null and an empty one, and a body that looks like a record's end.
    pages = [(3, "http://a/\r\nX: 1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "u", ""), (4, "u", "x\r\n\r\nWARC/1.1\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {int(r.capture_id): r for r in warc.resolved(warc.read_archives(spark, str(tmp_path / "w"), with_payload=True)).collect()}
    for key, _, body in pages:
        raw = (body or "").encode()
        assert (got[key].payload, got[key].payload_bytes) == (raw, len(raw))
        assert got[key].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert {k: r.original for k, r in got.items() if r.record_type == "revisit"} == {3: "1", 5: "2"}


PAGE = """<html><head><title>T</title></head><body><header>Site</header><div class="cookie-notice">ok?</div><main><article>
<header><h1>Big &amp; bold</h1><p>By me</p></header><p>One{0}<br>two <a href=x>link</a>&nbsp; three<p>Four <i>five{0}</i></p>
<div class="ad">buy</div><ul><li>a<li>b</ul><div class=x7>Follow us</div><section id="comments"><p>nice</p></section></article>
<aside>s</aside></main><script>if(a<b){{"</p>"}}</script><footer>f"""


def test_repeated_capture_ids_keep_their_own_payloads(spark, tmp_path):
    pages = [(1, "u", "a"), (2, "u", "a"), (2, "u", "b"), (3, "u", "b")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.resolved(warc.read_archives(spark, str(tmp_path / "w"), with_payload=True)).collect()
    assert sorted((int(r.capture_id), r.record_type, r.payload, r.original or "") for r in got) == [
        (1, "response", b"a", ""), (2, "response", b"b", ""), (2, "revisit", b"a", "1"), (3, "revisit", b"b", "2")]


def test_main_text_without_what_a_site_repeats(spark):
    want = "Big & bold\nOne{0} two link three\nFour five{0}\na\nb"
    assert page_text.main_text(PAGE.format(1)) == want.format(1) + "\nFollow us"
    rows = [(i, f"http://h.example/{i}", PAGE.format(i)) for i in range(8)] + [(8, None, None), (9, "http://h.example/", "<p>cut &am")]
    got = {r.page_id: r.text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: want.format(i) for i in range(8)}, 8: "", 9: "cut &am"}


@pytest.mark.parametrize("around", [
    '<body class="has-sidebar">{}', '<main class="no-sidebar">{}</main>', '<form id=f><input><select><option>o</select>{}<button>Go</button></form>',
    '<div>Welcome to this site</div><div class="has-sidebar">{}</div>', '<div class="sidebar-wrap">{}<div class="sidebar">Other things to read</div></div>', '<div class="navbar-top"><main>{}</main></div>'])
@pytest.mark.parametrize("article", ['<article class="post comments-open">{}</article>', "<div><h1>Title</h1>{}</div>"])
def test_elements_around_the_article_stay_whatever_they_say(around, article):
    page = around.format(article.format('<p>All of the text.</p><div class="ad">buy</div>'))
    assert page_text.main_text(page).removeprefix("Welcome to this site\n").removeprefix("Title\n") == "All of the text."


def test_comments_teasers_and_forms_beside_the_article_go():
    long = "Much longer than the article. " * 9
    for other in ('<section id="comments"><article class="comment">{}</article></section>', '<div class="related"><article>{}</article></div>',
                  '<form class="search">{}</form>', '<div class="cookie-notice">{}</div>', '<form><label>{}</label><input></form>'):
        assert page_text.main_text(f"<article><p>Short.</p></article>{other.format(long)}") == "Short."
        assert page_text.main_text(f'<div class="sidebar-wrap"><article>Short.</article>{other.format(long)}</div>') == "Short."
        assert page_text.main_text(f"<div>{long}</div>{other.format('Short.')}") == long.strip()


@pytest.mark.parametrize("article", ["<div>{}</div>", '<article class="post">{}</article>', '<div id="text"><h1>Title</h1>{}</div>'])
def test_captures_of_one_article_are_no_template(spark, article):
    # Made-up captures that differ in an advert, a footer and a date, and other pages of the same site.
    lines = [f"This is paragraph {i} of the article." for i in range(40)]
    text = "".join(f"<p>{x}</p>" for x in lines)
    page = '<div class="ad">Buy {0}</div><div class="x7">Today: {0}</div>' + article + '<div class="x8">Follow us</div><footer>Seen on day {0}</footer>'
    rows = [(i, "http://h.example/a", page.replace("{0}", str(i)).replace("{}", text)) for i in range(30)]
    rows += [(i, f"http://h.example/{i}", page.replace("{0}", str(i)).replace("{}", f"<p>Page {i} has a text of its own.</p>")) for i in range(30, 36)]
    got = {r.page_id: r.text for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("\n".join(lines) in got[i] for i in range(30))
    assert all(f"Page {i} has a text of its own." in got[i] for i in range(30, 36))
    assert not any("Follow us" in t for t in got.values())


def test_licences_by_phrase_and_by_notice(spark, docs):
    texts = ["Released under the MIT License. x under the mit-license", "the GNU General Public License; version 3, licensed", None,
             "Licensed under the Apache License, Version 2.0", "a mit of license apache"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in licences.with_licences(frame).collect()}
    assert (got[0].n_words, got[0].n_stated, got[0].first_word, got[0].last_word, got[0].labels) == (10, 2, 1, 6, "mit")
    assert (got[1].stated_labels, got[1].labels) == ("", "gpl-3") and 0 < got[1].licence_score <= 1
    assert (got[2].n_words, got[2].first_word, got[2].labels, got[2].licence_score) == (0, None, "", 0.0)
    assert got[3].labels == "apache-2" and got[4].labels == ""
    same_rows(licences.with_licences(docs))


def test_nearest_codes_equal_brute_force(spark):
    random.seed(5)
    codes = [random.getrandbits(64) for _ in range(300)]
    codes += [codes[0]] * 30 + [codes[1] ^ 1 << b for b in range(20)]
    frame = spark.createDataFrame([(i, c - (c >> 63 << 64)) for i, c in enumerate(codes)], "id long, code long")
    got = {}
    for r in hamming.top_k(frame, frame.where("id % 10 = 0"), 7, shard_codes=100, block_queries=9).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.id))
    for q in range(0, len(codes), 10):
        want = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:7]
        assert [x[1:] for x in sorted(got[q])] == want


def test_empty_tables(spark, docs, model):
    none = docs.where("false")
    frames = [passages.remove_repeats(none), simhash.near_duplicates(none), spm.encoded(none, model), licences.with_licences(none),
              mixture.mixed(none.withColumn("domain", F.lit("d"))), page_text.with_main_text(none.select(F.lit("u").alias("url"), F.col("text").alias("html")))]
    assert [f.count() for f in frames] == [0] * len(frames)
    codes = spark.createDataFrame([], "id long, code long")
    assert hamming.top_k(codes, codes).count() == 0
