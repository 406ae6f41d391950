"""Near-duplicate texts by SuperMinHash signatures, banding, verification and connected groups.

A text is the set of its distinct word shingles. Its signature has ``SIZE`` ranks. Each shingle deals the
ranks out by a random permutation of its own: in step ``j`` it offers a value from ``[j, j + 1)`` to the
``j``-th component of its permutation. As later steps can only offer larger values, a text is finished as soon as
every component has one, which for most texts is after two or three steps.

Texts that agree in a whole band of the signature share a bucket. Buckets are never expanded into all their pairs:

1. Shingles that stand in one set only cannot be shared, so sets with too many of them have no partner and leave.
2. Of the others, every set is compared with one partner, the set of its buckets with the least shingles of its own
   (copies count as one set). In a large group of near copies that joins nearly all of them.
3. What remains are pairs from different groups in one bucket. A short parity sketch gives the least number of
   shingles in which two sets can differ, which rules out nearly all pairs without a link. All that is left is compared.

Every link is confirmed on the full sets. With 32 bands of 4 ranks, a pair at the least similarity of 0.85 agrees in
17 bands on average; it is missed below ``LEAST_BANDS``, which happens less than once in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.llm.bitmaps import bitmap_of, listed
from tardy.llm.components import connected
from tardy.llm.hot_keys import join_counted
from tardy.llm.staging import staged
from tardy.llm.words import mix, slices, window_hashes, words_of

SHINGLE_WORDS = 3
LEAST_PERCENT = 85
SIZE, BANDS = 128, 32
LEAST_BANDS = 4
PARITY_WORDS = 16
#: Pairs of one set that are compared in one task.
PAIRS_PER_COPY = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its lower-cased (A-Z) shingles; a shorter text is one shingle."""
    found = words_of(pc.ascii_lower(texts))
    h = found.hashes()
    runs = window_hashes(h, words)
    sets = []
    for i, j in zip(found.first[:-1], found.first[1:]):
        sets.append(np.unique(runs[i:j - words + 1] if j - i >= words else window_hashes(h[i:j], j - i) if j > i else h[:0]))
    return sets


def signatures(sets: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """One SuperMinHash signature per set, all sets taking each step together. Empty sets keep the largest values."""
    if size > 256:
        raise ValueError("a signature has at most 256 ranks")
    out = np.full((len(sets), size), np.uint64(2**64 - 1))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = None
    for j in range(size):
        if not len(items):
            break
        draw = mix(items + np.uint64((j + 1) * int(_STEP) % 2**64))
        at = j + ((draw >> np.uint64(32)) * np.uint64(size - j) >> np.uint64(32)).astype(np.int64)
        if order is None:
            place = at
        else:
            row = np.arange(len(items))
            place = order[row, at].astype(np.int64)
            order[row, at] = order[:, j]
        np.minimum.at(out.reshape(-1), owner * size + place, (np.uint64(j) << np.uint64(32)) | (draw & _LOW))
        open_sets = out.max(axis=1) == np.uint64(2**64 - 1)
        left = open_sets[owner]
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (int(left.sum()), 1))
            order[np.arange(len(order)), at[left]] = 0
        elif not left.all():
            order = order[left]
        items, owner = items[left], owner[left]
    return out


def band_buckets(ranks: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per band of each signature."""
    parts = ranks.reshape(len(ranks), bands, -1)
    h = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64) * _STEP), parts.shape[:2])
    for i in range(parts.shape[2]):
        h = mix((h ^ parts[:, :, i]) * _STEP)
    return h


def parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """``PARITY_WORDS`` times 64 bits per set: each tells whether the set has an odd number of the shingles that fall on it.

    Shared shingles leave two sketches alike, so the sets differ in at least as many shingles as their sketches in bits.
    """
    out = np.zeros((len(sets), PARITY_WORDS), np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    slot = mix(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    word = (slot >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(out.reshape(-1), owner * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (slot & np.uint64(63)))
    return out


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), "<i8").reshape(-1, 2)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.reshape(-1).view(np.int64))


def _scan(docs: DataFrame, work: Callable[[list[np.ndarray]], list[pa.Array]], words: int, schema: str) -> DataFrame:
    """``(id, n, high, low)`` and more for every text: the size of its set, a 128-bit digest of it, and what ``work`` gives."""
    names = ["id", "n", "high", "low", *(field.split()[0] for field in schema.split(", "))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch, "text"):
                sets = shingle_sets(texts, words)
                digest = _digests(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(row, len(texts)), pa.array(np.array([len(s) for s in sets], np.int64)),
                    pa.array(digest[:, 0]), pa.array(digest[:, 1]), *work(sets)], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, n long, high long, low long, {schema}")


def _full_sets(docs: DataFrame, sets: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``(node, parity, shingles)`` of all sets in ``members``, from one document of each."""

    def whole(sets: list[np.ndarray]) -> list[pa.Array]:
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
        return [_lists(parity_sketches(sets)), pa.ListArray.from_arrays(ends, values)]

    wanted = staged(sets.join(members.select("node").distinct(), "node", "left_semi").select("node", "least", "high", "low"))
    marks = bitmap_of(wanted.select(F.xxhash64("least").alias("fingerprint")))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = listed(marks, batch.column("mark").to_numpy().view(np.uint64))
            yield batch.select(["id", "text"]).filter(pa.array(keep))

    # A bitmap of their ids picks the texts where they are read, so the corpus is not shuffled.
    kind = docs.schema["id"].dataType.simpleString()
    texts = docs.withColumn("mark", F.xxhash64("id")).mapInArrow(chosen, f"id {kind}, text string")
    found = _scan(texts, whole, words, "parity array<long>, shingles array<long>").drop("id", "n")
    return staged(wanted.drop("least").join(found, ["high", "low"]).dropDuplicates(["node"]).drop("high", "low"))


def _alike(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return shared * 100 >= (n_a + n_b - shared) * percent


def _may_be_alike(parity_a: Column, parity_b: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    differ = sum(F.bit_count(F.get(parity_a, F.lit(i)).bitwiseXOR(F.get(parity_b, F.lit(i)))) for i in range(PARITY_WORDS))
    return differ * (100 + percent) <= (n_a + n_b) * (100 - percent)


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are alike. ``a`` may stand in any number of pairs."""
    pairs = staged(pairs)
    counts = staged(pairs.groupBy("a").agg(F.count("*").alias("pairs")))
    copies = F.ceil(F.col("pairs") / PAIRS_PER_COPY)
    dealt = join_counted(pairs, counts, ["a"], "pairs").select("a", "b", F.pmod(F.xxhash64("b"), copies).alias("copy"))
    first = counts.join(full, F.col("a") == F.col("node")).select(
        "a", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy"), F.col("shingles").alias("left"))
    second = dealt.join(full, F.col("b") == F.col("node")).select("a", "b", "copy", F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return staged(second.join(first, ["a", "copy"]).where(
        _alike(shared, F.size("left"), F.size("right"), percent)).select("a", "b"))


def _with_partners(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The members that can have a partner, each with the number of its shingles that stand in other sets too."""
    alone = (
        full.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("node").alias("node")).where("sets = 1")
        .groupBy("node").agg(F.count("*").alias("alone"))
    )
    common = F.col("n") - F.coalesce("alone", F.lit(0))
    return staged(members.join(alone, "node", "left").withColumn("common", common).where(
        common * 100 >= F.col("n") * percent).select("bucket", "node", "n", "common"))


def _first_pairs(members: DataFrame) -> DataFrame:
    """For every set one partner: of the sets that lead its buckets, the one with which it shares most buckets."""
    leads = members.groupBy("bucket").agg(
        F.max(F.struct(F.col("common") / F.col("n"), "node")).getField("node").alias("lead"), F.count("*").alias("rows"))
    met = join_counted(members.select("node", "bucket"), staged(leads.where("rows > 1")), ["bucket"], "rows").where("node <> lead")
    best = met.groupBy("node", "lead").agg(F.count("*").alias("bands")).groupBy("node").agg(
        F.max(F.struct("bands", "lead")).getField("lead").alias("a"))
    return best.select("a", F.col("node").alias("b"))


def _other_pairs(members: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in one bucket that are not in one group yet and may still be alike."""
    rows = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = rows.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    most = parts.groupBy("bucket").agg(F.max(F.struct("size", "root")).getField("root").alias("most"),
                                       F.sum("size").alias("rows"), F.count("*").alias("groups"))
    rows = join_counted(rows, staged(most.where("groups > 1")), ["bucket"], "rows")
    rows = staged(rows.join(full.select("node", "parity"), "node"))
    a, b = rows.where("root <> most").alias("a"), rows.alias("b")
    pairs = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.root") != F.col("b.root"))
                   & ((F.col("b.root") == F.col("b.most")) | (F.col("a.node") < F.col("b.node")))
                   & _alike(F.least("a.common", "b.common"), F.col("a.n"), F.col("b.n"), percent)
                   & _may_be_alike(F.col("a.parity"), F.col("b.parity"), F.col("a.n"), F.col("b.n"), percent))
    pairs = pairs.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("bands")).where(F.col("bands") >= LEAST_BANDS).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = LEAST_PERCENT) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two texts are linked if they share at least ``percent`` % of their distinct shingles; ``component_id`` is the
    smallest id that a text reaches over links, its own included, and ``kept`` tells the row with that id. Null texts and
    texts without words have no shingles and no links. Repeated rows all stay. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    banded = _scan(docs, lambda sets: [_lists(band_buckets(signatures(sets)))], words, "buckets array<long>")
    marked = staged(banded.withColumn("row", F.monotonically_increasing_id()))
    sets = staged(marked.where("n > 0").groupBy("high", "low").agg(
        F.min("row").alias("node"), F.min("id").alias("least"), F.first("n").alias("n"), F.count("*").alias("copies")))
    posted = sets.select("node", "n").join(marked.select("row", "buckets"), F.col("node") == F.col("row")).select(
        "node", "n", F.explode("buckets").alias("bucket"))
    sizes = staged(posted.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    members = staged(join_counted(posted, sizes, ["bucket"], "size"))

    full = _full_sets(docs, sets, members, words)
    members = _with_partners(members, full, percent)
    links = _confirmed(_first_pairs(members), full, percent)
    more = _confirmed(_other_pairs(members, staged(connected(links)), full, percent), full, percent)
    groups = connected(links.union(more))

    rooted = staged(sets.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    named = staged(join_counted(rooted.drop("least"), staged(least), ["root"], "members").select("high", "low", "component_id", "copies"))
    linked = join_counted(marked.where("n > 0").select("id", "n", "high", "low"), named, ["high", "low"], "copies")
    alone = marked.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.select("id", "n", "component_id").union(alone).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
