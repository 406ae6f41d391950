"""Similar texts, spelling variants and collocations against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tardy.llm import bitmaps, collocations, minhash, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    w = WORD.findall(lower(text))
    return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def similar_texts():
    """Groups of near copies with up to seven edits, chains of copies, and odd texts."""
    rng = random.Random(5)
    texts = [None, "", " \t ", "one", "ONE", "one two", "One  two\n", "two one", "é É", "x " * 500]
    for size, words in ((120, 150), (5, 40), (3, 12)):
        base = [f"w{rng.randrange(900)}" for _ in range(words)]
        texts += [edited(rng, base, rng.randrange(8)) for _ in range(size)]
    chain = [f"c{i}" for i in range(200)]
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = edited(rng, chain, 4).split()
    texts.append(" ".join(f"v{i % 9973}" for i in range(60_000)))
    return texts + texts[20:30]


def test_similar_texts_equal_brute_force(spark, similar_texts):
    rows = [(i, t, 1, "mine") for i, t in enumerate(similar_texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, n long, bucket string")
    sets = [shingles(t) for t in similar_texts]
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    want = sorted((i, len(sets[i]), top(i), top(i) == i) for i in [*range(len(sets)), *range(5)])
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect())) == want
    assert len({w[2] for w in want}) > 20
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    guesses = []
    for _ in range(60):
        items = rng.integers(0, 2**63, 1000).astype(np.uint64)
        first, second = minhash.signatures([items[:900], items[100:]])
        guesses.append((first == second).mean())
    assert abs(np.mean(guesses) - 0.8) < 0.02
    ranks = minhash.signatures([items[:1], items[:1], items[:0]])
    assert (ranks[0] == ranks[1]).all() and len(set((ranks[0] >> np.uint64(32)).tolist())) == minhash.SIZE


def phrases_by_hand(texts, least, covered, top):
    """Collocations as their description says, one phrase at a time."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for size in range(1, 5):
                count[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    rows = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in gone:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


def test_collocations_equal_counts_by_hand(spark, monkeypatch):
    rng = random.Random(2)
    words = ["New", "york", "the", "OF", "é", "日本", "a", "ß,", "end.", "so\n", "x\ty"]
    texts = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, range(12, 1, -1), k=rng.randrange(40)))) for _ in range(300)]
    texts += [("en", None), ("en", ""), ("fr", ". ,\n"), ("de", "only here"), ("en", "new york city " * 3000), (None, "z" * 100_000)]
    rows = [(i, t, lang, 1) for i, (lang, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, phrase int")
    want = phrases_by_hand(texts + texts[:3], 5, 80, 40)
    got = collocations.collocations(docs, least=5, top=40)
    assert sorted(tuple(r)[:8] for r in got.collect()) == want and len(want) > 100
    monkeypatch.setattr(bitmaps, "BITMAP_BITS", 16)  # nearly every phrase falls on a foreign bit
    monkeypatch.setattr(collocations, "_SLICE_BYTES", 3000)
    assert sorted(tuple(r)[:8] for r in collocations.collocations(docs, least=5, top=40).collect()) == want
    assert collocations.collocations(docs.where("false")).count() == 0


def test_phrase_counts_travel_by_five_bytes_of_a_fingerprint():
    found = collocations._counted(np.array([7 << 24, (7 << 24) + 5, 1 << 63], np.uint64)).to_pydict()
    assert found == {"fingerprint": [7 << 24, -(1 << 63)], "n": [2, 1]}


def test_word_counts_equal_counts_by_hand(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Straße", "ABCDEf", "naïveté", "word", "letters", "x1y", "École-École", "日本abcde", "ab'cdefg"])
                      for _ in range(rng.randrange(60))) for _ in range(80)] + [None, "", "é" * 70_000, "ABCDE"]
    docs = spark.createDataFrame([(i - 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for every in (None, 7):
        want = Counter()
        for i, text in enumerate(texts):
            for w in re.findall("[A-Za-z\u00C0-\u00FF]+", lower(text)):
                h = zlib.crc32(f"{i - 3}:{w}".encode())
                w = w[:h % len(w)] + w[h % len(w) + 1:] if every and h % every == 0 else w
                want[w] += len(w) >= 5
        got = {r.word: r.n for r in spelling.word_counts(docs, slip_every=every).collect()}
        assert got == {w: n for w, n in want.items() if n}


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))) for _ in range(250)}
    for size in (30, 31, 32, 33, 34, 60, 3000):  # around the longest walk, and far beyond it
        base = "".join(rng.choice("abcd") for _ in range(size))
        words |= {base, base[1:], base[:-1], base[:9] + base[10:], "z" + base[1:], base[:-1] + "z", base[:20] + "y" + base[21:], base[:8] + "q" + base[8:]}
    count = {w: rng.choice([3, 4, 6, 8, 20, 40, 100]) for w in sorted(words)}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    rows = spelling.variants(spark.createDataFrame(list(count.items()), "word string, n long")).collect()
    want = [(w, form[w], root(w), n, len(near[w]), count[form[w]] if form[w] else None) for w, n in count.items()]
    key = lambda r: r[0]
    assert sorted(map(tuple, rows), key=key) == sorted(want, key=key)
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
