"""Property tests on small generated inputs: tidying, exact AUC and distributed positions."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tardy.functions import tidy
from tardy.operators.evaluation import roc_auc
from tardy.operators.ranking import with_positions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up names mixing case, padding, runs of spaces and accents in both Unicode forms.
words = st.sampled_from(["road", "AIR", "Yonyoñ", "lénostton", "in", "TRANSIT", "São", "x"])
names = st.lists(words, min_size=1, max_size=4).map(lambda ws: "  ".join(ws)) | st.text(
    alphabet=st.sampled_from(list(" aBcÉéñ")), max_size=12
)


@SETTINGS
@given(st.lists(names, min_size=1, max_size=8))
def test_tidy_is_idempotent_and_nfc(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(tidy("v").alias("t")).select("t", tidy("t").alias("tt")).collect()
    for r in rows:
        assert r.t == r.tt
        assert r.t == unicodedata.normalize("NFC", r.t)
        assert r.t == r.t.strip() and "  " not in r.t


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6).map(lambda i: i / 6), st.sampled_from([0, 1, None])), max_size=30))
def test_exact_auc_equals_pairwise_count(spark, rows):
    df = spark.createDataFrame(rows, "delay_risk_score double, is_late int")
    got = roc_auc(df).first()
    labelled = [(s, y) for s, y in rows if y is not None]
    want = brute_auc([s for s, _ in labelled], [y for _, y in labelled])
    assert (got.positives, got.negatives) == (sum(y for _, y in labelled), sum(1 - y for _, y in labelled))
    if want is None:
        assert got.roc_auc is None
    else:
        assert abs(got.roc_auc - want) < 1e-12


@SETTINGS
@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(1, 5))
def test_positions_follow_the_total_order(spark, scores, partitions):
    rows = [(f"S{i:03d}", s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id string, s int").repartition(3)
    got = {r.id: r.position for r in with_positions(df, [F.col("s").desc(), F.col("id").asc()], partitions).collect()}
    want = {key: i + 1 for i, (key, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
