"""Quality scores on held-out texts, and on odd ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from funnelforge.llm.queries import document_quality_scores
from funnelforge.llm.quality_ranking import FEATURES, KINDS, deal_out, features, fit_preferences, fit_quality_model, quality_score
from funnelforge.llm.words import WordHasher


def test_held_out_documents_are_ranked_by_quality(spark, sf001):
    scored = document_quality_scores(spark, sf001)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("quality is not null").collect()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.98
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_features_of_hand_made_texts():
    hasher = WordHasher()
    texts = pa.array(["x", "ab A", "", None, "so so so it is so it is", "ab A"]).slice(1)
    found = features(texts, hasher)
    assert found.shape == (5, FEATURES)
    pairs = {(0, 0): "ab", (0, 3): "b ", (3, 1): " A"}
    assert {divmod(int(i), KINDS) for i in np.flatnonzero(found[0, : KINDS * KINDS])} == set(pairs)
    assert (found[0] == found[4]).all() and not found[1].any() and not found[2].any()
    shares = [np.log1p(10 * 5 / 8), np.log1p(50 * 2 / 8), np.log1p(50 * 3 / 8), np.log1p(8) / 5]
    assert np.allclose(found[3, -4:], shares)


def test_threshold_is_the_quantile_of_good_texts():
    """Overlapping kinds: as many texts pass as are good, although the sample holds as many bad ones."""
    rng = np.random.default_rng(4)
    x, good = rng.normal(size=(4000, 3)), np.arange(4000) < 2000
    rng.shuffle(good)
    x[good, 0] += 1.5
    model = fit_preferences(x, good, good_share=0.9)
    passed = model(x) >= 0.5
    assert abs(0.9 * passed[good].mean() + 0.1 * passed[~good].mean() - 0.9) < 0.03
    assert model.weights[0] > 3 * abs(model.weights[1:]).max()


def test_odd_labels_and_texts(spark):
    rows = [(1, "fine words here"), (2, "%%% &&& !!!"), (3, None), (4, ""), (None, "who?"), (5, "é" * 300_000), (1, "fine words here")]
    docs = spark.createDataFrame([(*r, 0.0, True) for r in rows], "doc_id long, text string, score double, good boolean")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (4, None), (None, 1), (9, 0), (5, 7)], "doc_id long, quality int")
    score = lambda model, df: [r[0] for r in df.select(quality_score(F.col("text"), model)).collect()]
    got = score(fit_quality_model(docs, labels), docs)
    assert len(got) == 7 and all(0 <= s <= 1 for s in got)
    assert got[0] == got[6] > 0.5 > got[1] and got[2] == got[3]
    assert score(fit_quality_model(docs, labels.where("quality = 1")), docs) == [0.5] * 7
    none = docs.limit(0)
    assert score(fit_quality_model(none, labels.limit(0)), none) == []


def test_every_labelled_text_teaches(spark):
    """More texts than fit a block, few of them bad: all are dealt out, and every block has some of both kinds."""
    # Made-up texts.
    rows = [(i, "%%% &&& !!! " * 3 if i % 40 == 0 else f"fine words here and there {i}", i % 40 != 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    dealt = deal_out(docs.withColumn("id", F.col("doc_id").cast("string")), {True: 1170, False: 30}, block_size=100, least=10).collect()
    assert {r["doc_id"] for r in dealt} == set(range(1200))
    assert len(dealt) == len({(r["doc_id"], r["block"]) for r in dealt}) == 1170 + 30 * 4
    assert {(r["block"], r["good"]) for r in dealt} == {(b, g) for b in range(12) for g in (True, False)}
    model = fit_quality_model(docs, docs.selectExpr("doc_id", "int(good) as quality"), block_size=100, least=10)
    scores = docs.select("good", quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r["score"] > 0.5) == r["good"] for r in scores)
